-- uses: enriched_results
SELECT location_id, search_date, count(*) AS ct, CAST(sum(is_hp) AS BIGINT) AS sum_is_hp,
    count(*) FILTER (is_comp = 'F') AS own_results, count(*) FILTER (is_comp = 'T') AS rival_results,
    CAST(sum(is_bad_domain) AS BIGINT) AS neg_content_ct,
    min(result_rank) FILTER (is_hp_domain = 1) AS best_hp_rank
FROM enriched_results
WHERE search_date IS NOT NULL AND location_id IS NOT NULL
GROUP BY location_id, search_date
