SELECT 'result_repeats' AS check_name, count(*) - count(DISTINCT result_id) AS n_bad
FROM search_results
UNION ALL
SELECT 'result_no_location', count(DISTINCT result_id) FROM search_results r
WHERE NOT EXISTS (SELECT 1 FROM locations l
    WHERE l.tenant_id = r.tenant_id AND l.location_code = r.location_code)
UNION ALL
SELECT 'rank_no_weight', count(DISTINCT result_id) FROM search_results r
WHERE result_rank >= 0 AND NOT EXISTS (SELECT 1 FROM position_weights p
    WHERE p.result_rank = r.result_rank AND p.pos_parameter IS NOT NULL)
UNION ALL
SELECT 'location_no_tenant', count(*) FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM tenants t WHERE t.tenant_id = l.tenant_id)
UNION ALL
SELECT 'location_code_shared', count(*) FROM locations l
WHERE EXISTS (SELECT 1 FROM locations o WHERE o.tenant_id = l.tenant_id
    AND o.location_code = l.location_code AND o.location_id <> l.location_id)
UNION ALL
SELECT 'url_no_location', count(*) FROM location_urls
WHERE location_id NOT IN (SELECT location_id FROM locations)
UNION ALL
SELECT 'weight_conflict', count(*) FROM (
    SELECT 1 FROM source_weights
    WHERE source_code IS NOT NULL AND industry IS NOT NULL AND country IS NOT NULL
    GROUP BY source_code, industry, country HAVING count(DISTINCT weight) > 1)
