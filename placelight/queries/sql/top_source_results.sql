-- uses: source_coverage, location_terms, enriched_results, unique_results
SELECT c.location_id, c.source_code, c.db_url, t.search_term_type, t.term, e.result_id, c.src_rank,
    c.num_display_ratings, c.overall_rating, e.result_rank, e.url AS serp_url, r.rating,
    r.review_link_text, e.is_my_src
FROM source_coverage c
JOIN location_terms t ON t.location_id = c.location_id
LEFT JOIN enriched_results e
    ON e.location_id = c.location_id AND e.top_src = c.source_code AND e.result_rank >= 0
    AND (e.search_term_type, e.term) IS NOT DISTINCT FROM (t.search_term_type, t.term)
LEFT JOIN unique_results r ON r.result_id = e.result_id
WHERE c.src_rank <= 2
