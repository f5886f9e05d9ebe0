-- uses: weighted_slots
WITH rated AS (
    SELECT *, coalesce(weight2 > 0 OR is_map = 1, false) AS counts,
        if(is_map = 1, coalesce(rating_num, overall_rating) / 5, rating_num) AS r,
        (SELECT min(bad_value) FROM bad_domains WHERE domain_name = domain) AS bad_value
    FROM weighted_slots
), parts AS (
    SELECT *,
        if(counts, greatest(0.7, least(1.2, (coalesce(reviews_num, 0) + 10) / 40)), 0) AS net_ct,
        CASE WHEN NOT counts THEN 0 WHEN r IS NULL OR r = 0 THEN 0.4
            ELSE greatest(-0.4, least(1.2, (r - 0.4) / 0.5)) END AS net_rating,
        if(is_comp = 'F' OR is_hp_domain = 1, 1, 0.7::DOUBLE) - if(is_comp = 'T', 1, 0) AS net_me,
        0.2 * is_hp_domain + 0.75 * coalesce(bad_value, 0) AS w_else
    FROM rated
), scored AS (
    SELECT *, (w_hp + w_src * net_ct * net_rating) * net_me AS slot_score FROM parts
)
SELECT * REPLACE (
        if(abs(net_rating) < 1e-9, 0, net_rating) AS net_rating,
        if(abs(w_else) < 1e-9, 0, w_else) AS w_else,
        if(abs(slot_score) < 1e-9, 0, slot_score) AS slot_score),
    if(abs(w_rank * (slot_score + w_else)) < 1e-9, 0, w_rank * (slot_score + w_else)) AS slot_agg,
    CASE WHEN is_hp = 1 THEN if(result_rank > 0, 'HP match', 'HP not match')
        WHEN is_my_src = 1 THEN if(result_rank > 0, 'src pos', 'src 0')
        WHEN weight2 > 0 THEN 'src other' ELSE 'else' END AS cat
FROM scored
