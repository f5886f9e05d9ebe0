-- uses: result_urls, result_locations, domain_baselines
SELECT result_id, if(ct IS NULL, 0, 1) AS is_src2,
    if(ct IS NULL, -1, avg_rating) AS src_base_rating,
    if(ct IS NULL, -1, avg_reviews) AS src_base_reviews,
    if(ct IS NULL, -1, avg_rank) AS src_avg_rank
FROM result_urls
JOIN result_locations USING (result_id)
LEFT JOIN domain_baselines USING (industry, domain)
