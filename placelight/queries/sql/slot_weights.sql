-- uses: weighted_slots
SELECT kind, result_id, location_id, source_code, url, is_comp, w_rank, w_hp, w_map, w_indent, w_src
FROM weighted_slots
