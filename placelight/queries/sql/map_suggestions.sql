-- uses: best_search_results, source_coverage
SELECT result_id, location_id, search_term_type, term, search_date, tenant_id, location_name,
    industry, weight, result_rank, rating, review_link_text, map_link
FROM source_coverage JOIN best_search_results USING (location_id)
WHERE db_url IS NULL AND source_code = 'MAPS_PLACES' AND map_link IS NOT NULL
