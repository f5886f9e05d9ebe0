-- uses: unique_results, result_cleanup, result_urls, result_locations
SELECT industry, domain, count(*) AS ct, avg(result_rank) AS avg_rank,
    avg(CASE WHEN regexp_full_match(trim(rating, ' '), '[0-9]+(\.[0-9]+)?')
        THEN CAST(rating AS DOUBLE) END) AS avg_rating,
    avg(CASE WHEN regexp_full_match(trim(review_link_text, ' '), '[0-9]+(\.[0-9]+)?')
        THEN CAST(review_link_text AS DOUBLE) END) AS avg_reviews
FROM unique_results
JOIN result_cleanup USING (result_id)
JOIN result_urls USING (result_id)
JOIN result_locations USING (result_id)
WHERE is_map = 0 AND rating <> '' AND review_link_text <> ''
GROUP BY industry, domain
