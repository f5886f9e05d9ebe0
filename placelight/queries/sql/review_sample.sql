-- uses: review_candidates
SELECT review_id,
    CAST(row_number() OVER (ORDER BY md5('42:' || review_id), review_id) AS INTEGER) AS draw_no,
    comment_text
FROM review_candidates
QUALIFY draw_no <= 50000
