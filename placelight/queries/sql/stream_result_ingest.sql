-- uses: unique_results, result_cleanup, result_urls
WITH judged AS (
    SELECT *, CASE WHEN tenant_id IS NULL OR location_code IS NULL THEN 'no_location'
        WHEN search_date IS NULL THEN 'no_date'
        WHEN url IS NULL OR trim(url, ' ') = '' THEN 'no_url' END AS reason
    FROM unique_results
)
SELECT result_id, if(reason IS NULL, 'table', 'quarantine') AS destination, reason, search_date,
    domain, rating_num, reviews_num
FROM judged JOIN result_cleanup USING (result_id) JOIN result_urls USING (result_id)
