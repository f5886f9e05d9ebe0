SELECT location_id, l.tenant_id, coalesce(l.industry, t.industry) AS industry,
    if(country <> 'GB', 'US', country) AS country
FROM locations l LEFT JOIN tenants t ON t.tenant_id = l.tenant_id
