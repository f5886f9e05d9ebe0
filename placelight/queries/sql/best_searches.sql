-- uses: best_search_details
SELECT location_id, search_term_type, term, search_date, tenant_id, industry, tot_score,
    tot_abs_score, serp_score, serp_score_gp, old_rep_score, new_rep_score, score_change, hp_group
FROM best_search_details
