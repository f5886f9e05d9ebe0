-- uses: ngram_counts, topic_labels
WITH raw AS (
    SELECT unit_id, ngram, tf * (ln((1 + n) / (1 + df)) + 1) AS smooth,
        tf * (ln(n / df) + 1) AS plain, 1 + ln(tf) AS sublinear
    FROM (SELECT *, (SELECT count(DISTINCT unit_id) FROM topic_labels) AS n FROM ngram_counts)
)
SELECT unit_id, ngram, smooth / sqrt(sum(smooth * smooth) OVER unit) AS w_default,
    plain / sum(plain) OVER unit AS w_plain_l1,
    sublinear / sqrt(sum(sublinear * sublinear) OVER unit) AS w_sublinear
FROM raw
WINDOW unit AS (PARTITION BY unit_id)
