-- uses: known_url_profile, result_locations, domain_baselines
SELECT k.location_id, k.source_code, k.url, k.is_competitor, l.location_name, k.industry, k.domain,
    k.weight, k.overall_rating, k.num_ratings, b.avg_rating AS src_base_rating,
    b.avg_reviews AS src_base_reviews, b.avg_rank AS src_avg_rank
FROM known_url_profile k
JOIN locations l ON l.location_id = k.location_id
LEFT JOIN domain_baselines b ON b.industry = k.industry AND b.domain = k.domain
WHERE k.weight >= 0.01 AND k.in_serp = 0
    AND k.location_id IN (SELECT location_id FROM result_locations)
