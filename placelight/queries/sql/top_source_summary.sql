-- uses: top_source_results
SELECT location_id, source_code, search_term_type, term, min(src_rank) AS src_rank,
    max(is_my_src) AS is_my_src, if(count(db_url) = 0, 1, 0) AS no_db_url,
    avg(num_display_ratings) AS avg_display_ratings, avg(overall_rating) AS avg_rating,
    coalesce(min(result_rank), 99) AS min_rank
FROM top_source_results
GROUP BY location_id, source_code, search_term_type, term
