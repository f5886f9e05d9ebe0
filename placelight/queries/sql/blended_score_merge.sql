-- uses: best_searches
SELECT location_id, l.rep_score AS old_score, serp_score,
    coalesce(0.95 * l.rep_score + 0.05 * serp_score / 1000, l.rep_score) AS rep_score,
    if(l.rep_score IS NULL OR serp_score IS NULL, 0, 1) AS updated
FROM locations l
LEFT JOIN (SELECT location_id, max(serp_score) AS serp_score FROM best_searches GROUP BY ALL)
    USING (location_id)
