-- uses: stop_words
WITH cut AS (
    SELECT DISTINCT review_id, (SELECT words FROM stop_words) AS stops,
        regexp_split_to_array(lower(comment_text), '[;,.!*?~+'' \t-\r][ \t-\r]*') AS pieces
    FROM reviews
)
SELECT review_id, CAST(len(pieces) AS INTEGER) AS n_pieces,
    list_filter(pieces, lambda piece: piece <> '' AND NOT list_contains(stops, piece)) AS tokens
FROM cut
WHERE len(pieces) >= 5
