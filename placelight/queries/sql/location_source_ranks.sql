WITH kept AS (
    SELECT w.location_id, w.source_code, l.tenant_id, w.country AS country_lookup, w.industry,
        w.weight
    FROM location_source_weights w JOIN locations l ON l.location_id = w.location_id
    WHERE w.weight >= 0.01 AND w.source_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY w.location_id, w.source_code
        ORDER BY w.weight DESC, w.industry NULLS LAST, w.country NULLS LAST) = 1
)
SELECT *, CAST(rank() OVER (PARTITION BY location_id ORDER BY weight DESC) AS INTEGER) AS src_rank
FROM kept
