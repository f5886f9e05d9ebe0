-- uses: review_candidates, review_tokens, stop_words
WITH examples AS (
    SELECT regexp_split_to_array(lower(comment_text), '[;,.!*?~+'' \t-\r][ \t-\r]*') AS pieces
    FROM labelled_reviews WHERE contains(topics, 'medical_history')
), wanted AS (
    SELECT token, count(*) AS weight
    FROM (SELECT unnest(pieces) AS token FROM examples WHERE len(pieces) >= 5)
    WHERE token <> '' AND token NOT IN (SELECT unnest(words) FROM stop_words)
    GROUP BY token
), corpus AS (
    SELECT review_id, tokens FROM review_tokens JOIN review_candidates USING (review_id)
), counts AS (
    SELECT review_id, token, count(*) AS n
    FROM (SELECT review_id, unnest(tokens) AS token FROM corpus) GROUP BY ALL
), scored AS (
    SELECT review_id, round(coalesce(sum(n * weight)
        / (sqrt(sum(n * n)) * (SELECT sqrt(sum(weight * weight)) FROM wanted)), 0), 6) AS similarity
    FROM corpus LEFT JOIN counts USING (review_id) LEFT JOIN wanted USING (token)
    GROUP BY review_id
)
SELECT *, CAST(row_number() OVER (ORDER BY similarity DESC, review_id) AS INTEGER) AS match_rank
FROM scored
QUALIFY match_rank <= 200
