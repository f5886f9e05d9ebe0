-- uses: location_profile, url_parts, current_summaries, unique_results, result_locations
WITH shown AS (
    SELECT location_id, url, min(result_rank) AS best_rank
    FROM unique_results JOIN result_locations USING (result_id)
    GROUP BY location_id, url
)
SELECT k.location_id, k.source_code, k.url, k.is_competitor, p.industry, p.country_lookup,
    (SELECT max(w.weight) FROM source_weights w WHERE w.source_code = k.source_code
        AND w.industry = p.industry AND w.country = p.country_lookup) AS weight,
    u.domain, s.num_ratings, s.num_display_ratings, s.overall_rating, s.created_date,
    if(shown.url IS NULL, 0, 1) AS in_serp, shown.best_rank
FROM (SELECT DISTINCT * FROM location_urls) k
LEFT JOIN location_profile p ON p.location_id = k.location_id
LEFT JOIN url_parts u ON u.url = k.url
LEFT JOIN current_summaries s ON s.url = k.url
LEFT JOIN shown ON shown.location_id = k.location_id AND shown.url = k.url
