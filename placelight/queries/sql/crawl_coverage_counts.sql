-- uses: unique_results, result_locations
WITH located AS (
    SELECT * FROM unique_results JOIN result_locations USING (result_id)
), levels AS (
    SELECT 'tenant' AS level, CAST(tenant_id AS VARCHAR) AS key_value, search_term_type, term
    FROM located
    UNION ALL SELECT 'location', CAST(location_id AS VARCHAR), search_term_type, term FROM located
    UNION ALL SELECT 'industry', industry, search_term_type, term FROM located
)
SELECT level, key_value, CAST(sum(n) AS BIGINT) AS n_results, count(*) AS n_terms
FROM (SELECT *, count(*) AS n FROM levels GROUP BY ALL)
GROUP BY level, key_value
