-- uses: slot_union
WITH parts AS (
    SELECT *, 0.5::DOUBLE * is_hp + 0.5::DOUBLE * is_hp_domain AS b,
        least(1, indent_count / 4) AS i, 0.75 * least(indent_count / 3, 2) AS j
    FROM slot_union
)
SELECT * EXCLUDE (b, i, j),
    (SELECT max(pos_parameter) / 2 FROM position_weights p
        WHERE p.result_rank = parts.result_rank) AS w_rank,
    greatest((is_map + has_map + i) / 4, is_hp, is_hp_domain / 2) * (b + j + 1.5 * has_map) AS w_hp,
    greatest((is_map + has_map) / 4, is_hp, is_hp_domain / 2) * (b + 1.5 * has_map) AS w_map,
    greatest(i / 4, is_hp, is_hp_domain / 2) * (b + j) AS w_indent,
    (3 * greatest(dom_wgt, map_wgt) + 0.25) / if(subrank > 0, 2, 1) AS w_src
FROM parts
