-- uses: scored_slots
WITH rolled AS (
    SELECT location_id, industry, search_term_type, term, search_date, domain, is_map,
        count(*) FILTER (result_rank > 0) AS num_results,
        CAST(sum(is_hp) AS BIGINT) AS num_hp,
        max((w_hp + net_me) * w_rank) AS max_hp_score,
        max(least(1.5, w_map)) AS max_w_map,
        max((w_indent + net_me) * w_rank) AS max_w_indent,
        max(w_src * net_ct * net_rating * net_me * w_rank) AS max_src_score,
        max(w_src * net_ct * net_rating * net_me * w_rank * is_map) AS max_map_score,
        max(indent_count) AS max_indents, max(has_map) AS max_map,
        sum(w_rank * w_else) AS w_else,
        if(location_id IN (SELECT location_id FROM locations WHERE web IS NULL), -1, max(is_hp))
            AS hp_group,
        max(if(is_comp = 'F' AND is_hp_domain = 0, 1, 0)) AS is_my_src
    FROM scored_slots
    WHERE result_rank >= 0
    GROUP BY location_id, industry, search_term_type, term, search_date, domain, is_map
)
SELECT * REPLACE (
    if(abs(max_hp_score) < 1e-9, 0, max_hp_score) AS max_hp_score,
    if(abs(max_w_indent) < 1e-9, 0, max_w_indent) AS max_w_indent,
    if(abs(max_src_score) < 1e-9, 0, max_src_score) AS max_src_score,
    if(abs(max_map_score) < 1e-9, 0, max_map_score) AS max_map_score,
    if(abs(w_else) < 1e-9, 0, w_else) AS w_else)
FROM rolled
