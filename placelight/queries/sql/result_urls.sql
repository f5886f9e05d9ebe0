-- uses: unique_results, url_parts
SELECT result_id, url_noscheme, url_noslash, url_norm, host, domain
FROM unique_results LEFT JOIN url_parts USING (url)
