-- uses: domain_scores
WITH added AS (
    SELECT location_id, industry, search_term_type, term, search_date,
        CAST(sum(num_results) AS BIGINT) AS num_results, CAST(sum(num_hp) AS BIGINT) AS num_hp,
        sum(d.w_else) AS w_else, max(d.max_hp_score) AS max_hp_score,
        max(d.max_map_score) AS max_map_score, max(max_indents) AS max_indents,
        max(max_map) AS max_map, max(hp_group) AS hp_group, sum(s) AS sum_src_score,
        max(max_w_map) + max(max_w_indent) + sum(s) + max(d.max_map_score) + sum(d.w_else)
            AS tot_score,
        max(max_w_map) + max(max_w_indent) + sum(abs(s)) + max(abs(d.max_map_score))
            + sum(abs(d.w_else)) AS tot_abs_score,
        count(*) FILTER (s > 0) AS num_srcs,
        count(*) FILTER (is_map = 0 AND is_my_src = 1) AS num_my_srcs
    FROM (SELECT *, if(is_map = 0, max_src_score, 0) AS s FROM domain_scores) d
    GROUP BY location_id, industry, search_term_type, term, search_date
)
SELECT * REPLACE (
    if(abs(w_else) < 1e-9, 0, w_else) AS w_else,
    if(abs(sum_src_score) < 1e-9, 0, sum_src_score) AS sum_src_score,
    if(abs(tot_score) < 1e-9, 0, tot_score) AS tot_score,
    if(abs(tot_abs_score) < 1e-9, 0, tot_abs_score) AS tot_abs_score)
FROM added
