-- uses: unique_results, result_cleanup, result_urls, result_locations, homepage_match
-- uses: known_url_match, result_best_source, score_inputs
SELECT result_id, search_term_type, term, search_date, result_rank, subrank, url, c.has_map,
    is_map, c.indent_count, rating_num, reviews_num, domain, location_id, industry, is_hp,
    is_hp_domain, src, is_comp, is_my_src, dom_wgt, map_wgt, top_src, weight2, overall_rating,
    if(domain IN (SELECT domain_name FROM bad_domains), 1, 0) AS is_bad_domain
FROM unique_results
JOIN result_cleanup c USING (result_id)
JOIN result_urls USING (result_id)
JOIN result_locations USING (result_id)
JOIN homepage_match USING (result_id)
JOIN known_url_match USING (result_id)
JOIN result_best_source USING (result_id)
JOIN score_inputs USING (result_id)
