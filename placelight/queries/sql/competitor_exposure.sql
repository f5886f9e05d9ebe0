-- uses: unique_results, result_locations, known_url_match
WITH searches AS (
    SELECT location_id, src, count(*) FILTER (is_comp = 'F') AS own,
        count(*) FILTER (is_comp = 'T') AS rival,
        min(result_rank) FILTER (is_comp = 'F') AS own_rank,
        min(result_rank) FILTER (is_comp = 'T') AS rival_rank
    FROM unique_results
    JOIN result_locations USING (result_id)
    JOIN known_url_match USING (result_id)
    WHERE result_rank >= 0 AND is_comp IN ('F', 'T')
    GROUP BY location_id, src, search_term_type, term, search_date
)
SELECT location_id, src, CAST(sum(own) AS BIGINT) AS own_results,
    CAST(sum(rival) AS BIGINT) AS rival_results, min(own_rank) AS own_best_rank,
    min(rival_rank) AS rival_best_rank, count(*) AS n_searches,
    count(*) FILTER (own = 0 OR rival_rank < own_rank) AS n_lost
FROM searches
GROUP BY location_id, src
