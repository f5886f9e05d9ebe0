-- uses: search_scores, search_totals
SELECT s.*, t.* EXCLUDE (location_id, industry, search_term_type, term, search_date, num_results,
    tot_score, tot_abs_score)
FROM search_scores s
JOIN search_totals t ON t.location_id = s.location_id
    AND (t.search_term_type, t.term, t.search_date)
        IS NOT DISTINCT FROM (s.search_term_type, s.term, s.search_date)
QUALIFY s.tot_abs_score >= max(s.tot_abs_score) OVER (PARTITION BY s.location_id) - 1e-9
