-- uses: known_url_profile
SELECT industry, country_lookup, domain, avg(weight) AS avg_weight,
    if(max(weight) > 0, max(weight), 0) AS dom_wgt,
    if(max(weight) > 0, first(source_code ORDER BY weight DESC NULLS LAST, source_code), '')
        AS dom_src
FROM known_url_profile
WHERE industry IS NOT NULL AND country_lookup IS NOT NULL AND domain IS NOT NULL
GROUP BY industry, country_lookup, domain
