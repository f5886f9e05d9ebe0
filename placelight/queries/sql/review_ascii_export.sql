WITH stripped AS (
    SELECT DISTINCT review_id, comment_text AS original,
        regexp_replace(comment_text, '[^\x00-\x7F]', '', 'g') AS kept
    FROM reviews
)
SELECT review_id, nullif(kept, '') AS comment_text,
    CAST(coalesce(length(original) - length(kept), 0) AS INTEGER) AS n_removed
FROM stripped
