-- uses: unique_results, location_profile
SELECT r.result_id, p.location_id, p.web, coalesce(p.industry, t.industry) AS industry,
    coalesce(p.country_lookup, 'US') AS country, coalesce(p.hp_count, 0) AS hp_count
FROM unique_results r
LEFT JOIN location_profile p ON p.tenant_id = r.tenant_id AND p.location_code = r.location_code
LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
QUALIFY row_number() OVER (PARTITION BY r.result_id ORDER BY p.location_id) = 1
