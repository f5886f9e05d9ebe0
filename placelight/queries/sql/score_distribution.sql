-- uses: best_searches
SELECT industry, serp_score_gp, count(*) AS n_searches, count(DISTINCT location_id) AS n_locations,
    count(DISTINCT tenant_id) AS n_tenants, avg(serp_score) AS avg_serp_score,
    avg(score_change) AS avg_score_change, count(*) FILTER (score_change > 0) AS n_up,
    count(*) FILTER (score_change < 0) AS n_down
FROM best_searches
GROUP BY industry, serp_score_gp
