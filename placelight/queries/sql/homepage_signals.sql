-- uses: scored_slots
SELECT location_id, industry, search_term_type, term, search_date,
    count(*) FILTER (w_hp > 0) AS ct_like_hp,
    max(least(1.5, w_map)) + max((w_indent + net_me) * w_rank) AS hp_score,
    CAST(sum(is_hp * is_map) AS BIGINT) AS hp_on_map,
    sum(is_hp * is_map * overall_rating) AS hp_map_rating,
    sum(is_hp * is_map * reviews_num) AS hp_map_reviews
FROM scored_slots
WHERE result_rank >= 0
GROUP BY location_id, industry, search_term_type, term, search_date
