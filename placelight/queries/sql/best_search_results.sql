-- uses: unique_results, result_locations, result_urls, best_searches
SELECT r.* EXCLUDE (tenant_id), l.location_id, n.location_name, u.domain
FROM unique_results r
JOIN result_locations l ON l.result_id = r.result_id
JOIN result_urls u ON u.result_id = r.result_id
JOIN locations n ON n.location_id = l.location_id
JOIN best_searches b ON b.location_id = l.location_id
    AND (b.search_term_type, b.term, b.search_date)
        IS NOT DISTINCT FROM (r.search_term_type, r.term, r.search_date)
