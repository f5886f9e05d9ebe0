-- uses: best_search_details, page_summary, top_sources_side_by_side, location_profile
-- uses: best_term_counts, term_volumes
SELECT b.location_id, b.search_term_type, b.term, b.search_date,
    if(sum_src_score = 0 AND (total_search_count >= 1000000 OR term_ct >= 3) AND sum_is_hp = 0
        AND src1_mine IS DISTINCT FROM 1 AND src2_mine IS DISTINCT FROM 1, 1, 0) AS broad_term,
    if(max_hp_score <= 0.7 + 1e-9 AND num_srcs = 0, 1, 0) AS bad_term,
    if(sum_map = 0 AND sum_is_hp + sum_my_srcs > 0, 1, 0) AS missing_map,
    hp_group, min_hp_rank, hp_missing_rhs, hp_indents, neg_content_ct, neg_content_worst_rank,
    src1, src1_cat, src1_rank, src1_rating, src2, src2_cat, src2_rank, src2_rating, term_ct,
    hp_count, total_search_count, num_hp, max_hp_score, sum_src_score, max_map_score, w_else,
    max_indents, max_map, tot_score, tot_abs_score, serp_score, flag_no_reviews, num_srcs,
    num_my_srcs, flag_results
FROM best_search_details b
LEFT JOIN page_summary p ON p.location_id = b.location_id
    AND (p.search_term_type, p.term) IS NOT DISTINCT FROM (b.search_term_type, b.term)
LEFT JOIN top_sources_side_by_side s ON s.location_id = b.location_id
    AND (s.search_term_type, s.term) IS NOT DISTINCT FROM (b.search_term_type, b.term)
LEFT JOIN location_profile l ON l.location_id = b.location_id
LEFT JOIN best_term_counts c ON c.term = b.term
LEFT JOIN term_volumes v ON v.term = b.term
