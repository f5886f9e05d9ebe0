-- uses: review_tokens
SELECT token, count(*) AS freq, count(DISTINCT review_id) AS n_reviews
FROM (SELECT review_id, unnest(tokens) AS token FROM review_tokens)
GROUP BY token
