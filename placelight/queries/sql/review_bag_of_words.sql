-- uses: review_tokens, token_frequency
SELECT review_id, token, count(*) AS n
FROM (SELECT review_id, unnest(tokens) AS token FROM review_tokens)
WHERE token IN (SELECT token FROM token_frequency WHERE freq >= 2)
GROUP BY review_id, token
