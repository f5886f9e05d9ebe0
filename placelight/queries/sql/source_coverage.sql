-- uses: location_source_ranks, current_summaries
WITH own AS (
    SELECT DISTINCT location_id, source_code, url
    FROM location_urls WHERE is_competitor = 'F' AND url IS NOT NULL
)
SELECT location_id, source_code, url AS db_url, tenant_id, country_lookup, industry, weight,
    src_rank, num_display_ratings, overall_rating
FROM location_source_ranks
LEFT JOIN own USING (location_id, source_code)
LEFT JOIN current_summaries USING (url)
