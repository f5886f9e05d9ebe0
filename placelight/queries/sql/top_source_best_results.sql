-- uses: top_source_results
SELECT location_id, source_code, db_url, search_term_type, term, result_id, src_rank,
    overall_rating, result_rank, serp_url, is_my_src
FROM top_source_results
QUALIFY result_rank IS NULL OR result_rank
    = min(result_rank) OVER (PARTITION BY location_id, source_code, search_term_type, term)
