-- uses: homepage_counts
SELECT l.location_id, l.tenant_id, l.location_code, l.country,
    CASE WHEN l.country IS NULL THEN NULL WHEN l.country = 'GB' THEN 'GB' ELSE 'US' END
        AS country_lookup,
    coalesce(l.industry, t.industry) AS industry, l.web, c.hp_count
FROM locations l
JOIN tenants t ON t.tenant_id = l.tenant_id
LEFT JOIN homepage_counts c ON c.web = l.web
