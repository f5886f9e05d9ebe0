SELECT *,
    CAST(rank() OVER (PARTITION BY industry, country ORDER BY weight DESC) AS INTEGER) AS src_rank,
    CAST(rank() OVER (PARTITION BY industry ORDER BY weight DESC) AS INTEGER) AS industry_rank
FROM (SELECT source_code, industry, country, max(weight) AS weight FROM source_weights GROUP BY ALL)
WHERE weight > 0.01
