-- uses: search_totals
WITH scaled AS (
    SELECT t.*, l.tenant_id, l.rep_score, 1000 * l.rep_score AS old_rep_score,
        CASE WHEN tot_score < 1 THEN 190 + 30 * (tot_score - 1)
            WHEN tot_score < 7 THEN 190 + 110 * (tot_score - 1)
            ELSE 850 + 50 * (tot_score - 7) END AS points
    FROM search_totals t LEFT JOIN locations l ON l.location_id = t.location_id
), whole AS (
    SELECT *, if(points IS NULL, NULL,
        CAST(trunc(round(greatest(0, least(999, points)), 6)) AS INTEGER)) AS serp_score
    FROM scaled
), blended AS (
    SELECT *, 0.95 * old_rep_score + 0.05::DOUBLE * serp_score AS new_rep_score FROM whole
)
SELECT location_id, industry, search_term_type, term, search_date, tenant_id, num_results,
    tot_score, tot_abs_score, serp_score, (serp_score + 50) // 100 * 100 AS serp_score_gp,
    old_rep_score, new_rep_score,
    CAST(trunc(round(new_rep_score - old_rep_score, 6)) AS INTEGER) AS score_change,
    if(rep_score = 0, 1, 0) AS flag_no_reviews, if(num_results < 11, 1, 0) AS flag_results,
    2 * num_my_srcs - num_srcs AS src_diff
FROM blended
