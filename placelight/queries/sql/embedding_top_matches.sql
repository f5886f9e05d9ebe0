WITH usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), sums AS (
    SELECT label, place, sum(x) AS x
    FROM (SELECT label, unnest(v) AS x, unnest(range(64)) AS place FROM usable)
    WHERE label IS NOT NULL
    GROUP BY label, place
), wanted AS (
    SELECT label AS query_label, list(x ORDER BY place) AS q FROM sums GROUP BY label
), scored AS (
    SELECT query_label, vec_id, round(coalesce(list_dot_product(q, v)
        / nullif(sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(v, v)), 0), 0), 6) AS similarity
    FROM wanted, usable
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY query_label ORDER BY similarity DESC, vec_id) AS INTEGER) AS match_rank
FROM scored
QUALIFY match_rank <= 200
