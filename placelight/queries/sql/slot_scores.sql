-- uses: scored_slots
SELECT kind, result_id, location_id, source_code, url, is_comp, net_ct, net_rating, net_me, w_else,
    slot_score, slot_agg, cat
FROM scored_slots
