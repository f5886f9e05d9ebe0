-- uses: result_urls, result_locations, homepage_parts
SELECT result_id, hp, hp_domain,
    CASE WHEN hp = url_norm AND hp_count <= 3 THEN 1 ELSE 0 END AS is_hp,
    CASE WHEN hp_domain = domain THEN 1 ELSE 0 END AS is_hp_domain
FROM result_urls JOIN result_locations USING (result_id) LEFT JOIN homepage_parts USING (web)
