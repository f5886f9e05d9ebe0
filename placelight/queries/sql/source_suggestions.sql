-- uses: best_search_results, source_coverage, source_domain_counts
SELECT r.result_id, c.source_code, r.location_id, search_term_type, term, search_date, c.tenant_id,
    location_name, c.industry, c.weight, r.domain, result_rank, rating, review_link_text, map_link,
    url
FROM source_coverage c
JOIN source_domain_counts d USING (source_code, industry, country_lookup)
JOIN best_search_results r ON r.location_id = c.location_id AND r.domain = d.domain
WHERE c.db_url IS NULL
