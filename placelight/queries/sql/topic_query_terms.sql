-- uses: token_frequency
SELECT token, count(*) AS n
FROM (
    SELECT unnest(regexp_split_to_array(lower(comment_text), '[ \t-\r]+')) AS token
    FROM labelled_reviews WHERE contains(topics, 'medical_history'))
WHERE token IN (SELECT token FROM token_frequency WHERE freq >= 2)
GROUP BY token
