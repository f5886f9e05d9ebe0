-- uses: known_url_profile
SELECT source_code, domain, industry, country_lookup, count(*) AS ct, min(weight) AS weight
FROM known_url_profile
GROUP BY source_code, domain, industry, country_lookup
