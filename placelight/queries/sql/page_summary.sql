-- uses: enriched_results
SELECT location_id, search_term_type, term, count(*) AS ct,
    CAST(sum(is_hp) AS BIGINT) AS sum_is_hp, CAST(sum(is_my_src) AS BIGINT) AS sum_my_srcs,
    count(*) FILTER (is_map = 1 OR domain = 'atlas.example') AS sum_map,
    count(*) FILTER ((is_map = 1 OR domain = 'atlas.example') AND is_hp_domain = 1) AS sum_map_hp,
    count(*) FILTER (is_hp_domain = 1 AND is_map = 1 AND has_map = 0) AS hp_missing_rhs,
    CAST(sum(if(is_hp_domain = 1 AND indent_count > 3, indent_count, 0)) AS BIGINT) AS hp_indents,
    count(*) FILTER (is_bad_domain = 1) AS neg_content_ct,
    min(if(is_hp_domain = 1, result_rank, 99)) AS min_hp_rank,
    min(if(is_bad_domain = 1, result_rank, 99)) AS neg_content_worst_rank
FROM enriched_results
GROUP BY location_id, search_term_type, term
