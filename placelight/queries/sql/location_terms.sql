-- uses: unique_results, result_locations
SELECT DISTINCT location_id, search_term_type, term
FROM unique_results JOIN result_locations USING (result_id)
WHERE location_id IS NOT NULL
