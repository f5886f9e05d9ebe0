-- uses: unique_results, result_locations, search_scores
WITH loads AS (
    SELECT location_id, industry, search_term_type, term, search_date,
        bool_or(loaded_at < TIMESTAMP '2024-02-12') AS has_old,
        bool_or(loaded_at >= TIMESTAMP '2024-02-12') AS has_new
    FROM unique_results JOIN result_locations USING (result_id)
    WHERE result_rank >= 0
    GROUP BY ALL
)
SELECT s.location_id, s.industry, s.search_term_type, s.term, s.search_date, num_results, tot_score,
    serp_score,
    CASE WHEN NOT has_new THEN 'kept' WHEN has_old THEN 'updated' ELSE 'inserted' END AS change_kind
FROM search_scores s
JOIN loads l ON (l.location_id, l.industry, l.search_term_type, l.term, l.search_date)
    IS NOT DISTINCT FROM (s.location_id, s.industry, s.search_term_type, s.term, s.search_date)
