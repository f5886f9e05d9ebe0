-- uses: enriched_results, missing_listings, missing_homepages
SELECT 'found' AS kind, result_id, location_id, src AS source_code, url, is_comp, industry,
    search_term_type, term, search_date, result_rank, subrank, domain, weight2, dom_wgt, map_wgt,
    is_hp, is_hp_domain, is_map, has_map, indent_count, is_my_src, rating_num, reviews_num,
    overall_rating
FROM enriched_results
WHERE result_id IN (
    SELECT first_id FROM (
        SELECT * EXCLUDE (result_id, loaded_at), min(result_id) AS first_id
        FROM search_results GROUP BY ALL))
UNION ALL
SELECT 'listing', NULL, location_id, source_code, url, is_competitor, industry,
    '', location_name, DATE '2024-04-01', -1, 0, domain, weight, weight, 0,
    0, 0, if(contains(source_code, 'MAPS'), 1, 0), 0, 0, 1, NULL, NULL, overall_rating
FROM missing_listings
UNION ALL
SELECT 'homepage', NULL, location_id, '', web, '', industry,
    '', location_name, DATE '2024-04-01', -1, 0, domain, 1, 0, 0,
    1, 1, 0, 0, 0, 0, -1, -1, NULL
FROM missing_homepages
