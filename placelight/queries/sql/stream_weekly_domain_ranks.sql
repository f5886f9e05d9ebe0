-- uses: unique_results, result_cleanup, result_urls
SELECT CAST(date_trunc('week', search_date) AS DATE) AS week_start, domain, count(*) AS ct,
    avg(result_rank) AS avg_rank, avg(rating_num) FILTER (rating_num > 0) AS avg_rating,
    count(*) FILTER (CAST(loaded_at AS DATE) - search_date >= 2) AS n_late
FROM unique_results JOIN result_cleanup USING (result_id) JOIN result_urls USING (result_id)
WHERE search_date IS NOT NULL AND domain IS NOT NULL AND is_map = 0
GROUP BY ALL
