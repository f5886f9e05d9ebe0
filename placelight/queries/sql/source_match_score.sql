-- uses: result_cleanup, result_locations, result_best_source, location_source_stats
WITH compared AS (
    SELECT result_id, rating_num, reviews_num, coalesce(s.ct, 0) AS sum_srcs,
        if(s.ct IS NULL, 0, s.avg_rating) AS src_rating,
        if(s.ct IS NULL, 0, s.avg_num_ratings) AS src_revs
    FROM result_cleanup
    JOIN result_locations l USING (result_id)
    JOIN result_best_source b USING (result_id)
    LEFT JOIN location_source_stats s
        ON s.location_id = l.location_id AND s.source_code = b.dom_src AND s.is_competitor = 'F'
), scored AS (
    SELECT *, CASE WHEN sum_srcs = 0 THEN 0 WHEN sum_srcs > 1 THEN 0.5
        ELSE 1 - abs(coalesce(rating_num, 0) - coalesce(src_rating, 0) / 5)
            - if(floor(0.85 * CAST(src_revs AS DECIMAL(18, 3))) < reviews_num
                AND reviews_num < ceil(1.15 * CAST(src_revs AS DECIMAL(18, 3))), 0, 0.3)
        END AS score
    FROM compared
)
SELECT result_id, sum_srcs, src_rating, src_revs, if(abs(score) < 1e-9, 0, score) AS src_match_score
FROM scored
