-- uses: top_source_summary
WITH placed AS (
    SELECT *, if(no_db_url = 1, -1, 1) AS cat, row_number() OVER (
        PARTITION BY location_id, search_term_type, term ORDER BY src_rank, source_code) AS place
    FROM top_source_summary
)
SELECT a.location_id, a.search_term_type, a.term,
    a.source_code AS src1, a.cat AS src1_cat, a.min_rank AS src1_rank,
    a.avg_rating AS src1_rating, a.is_my_src AS src1_mine,
    b.source_code AS src2, b.cat AS src2_cat, b.min_rank AS src2_rank,
    b.avg_rating AS src2_rating, b.is_my_src AS src2_mine
FROM placed a
LEFT JOIN placed b ON b.place = 2 AND b.location_id = a.location_id
    AND (b.search_term_type, b.term) IS NOT DISTINCT FROM (a.search_term_type, a.term)
WHERE a.place = 1
