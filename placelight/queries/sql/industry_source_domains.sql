-- uses: known_url_profile
SELECT industry, source_code, domain, weight, count(*) AS ct FROM known_url_profile GROUP BY ALL
