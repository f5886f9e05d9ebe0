-- uses: unique_results
SELECT term, count(*) AS ct, avg(r.total_search_count) AS total_search_count,
    min(r.total_search_count) AS min_tsc
FROM unique_results r
GROUP BY term
