-- uses: unique_results, result_cleanup, result_urls, result_locations, known_url_match
-- uses: map_listing_stats, current_summaries, domain_weights
WITH weights AS (
    SELECT source_code, industry, country, max(weight) AS weight FROM source_weights GROUP BY ALL
), norms AS (
    SELECT industry, max(category) AS category,
        max(average_star_rating) FILTER (country = 'DEFAULT') AS average_star_rating,
        max(characteristic_frequency) FILTER (country = 'DEFAULT') AS characteristic_frequency,
        max(ideal_review_num) FILTER (country = 'DEFAULT') AS ideal_review_num,
        max(min_number_total_reviews) FILTER (country = 'DEFAULT') AS min_number_total_reviews
    FROM industry_thresholds
    GROUP BY industry
)
SELECT result_id, coalesce(m.weight, w.weight) AS weight,
    coalesce(m.weight, w.weight, d.avg_weight) AS weight2,
    coalesce(m.num_ratings, s.num_ratings) AS num_ratings,
    coalesce(m.num_display_ratings, s.num_display_ratings) AS num_display_ratings,
    coalesce(s.overall_rating, m.overall_rating) AS overall_rating,
    coalesce(s.created_date, m.created_date) AS created_date,
    n.* EXCLUDE (industry)
FROM unique_results r
JOIN result_cleanup c USING (result_id)
JOIN result_urls u USING (result_id)
JOIN result_locations l USING (result_id)
JOIN known_url_match k USING (result_id)
LEFT JOIN map_listing_stats m
    ON m.location_id = if(c.is_map = 1, l.location_id, NULL) AND m.is_competitor = 'F'
LEFT JOIN current_summaries s ON s.url = r.url
LEFT JOIN weights w ON w.source_code = k.src AND w.industry = l.industry AND w.country = l.country
LEFT JOIN domain_weights d
    ON d.industry = l.industry AND d.country_lookup = l.country AND d.domain = u.domain
LEFT JOIN norms n ON n.industry = l.industry
