-- uses: best_searches, location_overview, homepage_suggestions, source_suggestions, map_suggestions
WITH suggested AS (
    SELECT 'homepage' AS kind, location_id, search_term_type, term, search_date
    FROM homepage_suggestions
    UNION ALL
    SELECT 'source', location_id, search_term_type, term, search_date FROM source_suggestions
    UNION ALL
    SELECT 'map', location_id, search_term_type, term, search_date FROM map_suggestions
)
SELECT b.location_id, b.search_term_type, b.term, b.search_date, b.serp_score, b.new_rep_score,
    o.broad_term, o.bad_term, o.src1, o.src2, count(*) FILTER (kind = 'homepage') AS n_homepage,
    count(*) FILTER (kind = 'source') AS n_source, count(*) FILTER (kind = 'map') AS n_map
FROM best_searches b
JOIN location_overview o ON o.location_id = b.location_id
    AND (o.search_term_type, o.term, o.search_date)
        IS NOT DISTINCT FROM (b.search_term_type, b.term, b.search_date)
LEFT JOIN suggested s ON s.location_id = b.location_id
    AND (s.search_term_type, s.term, s.search_date)
        IS NOT DISTINCT FROM (b.search_term_type, b.term, b.search_date)
GROUP BY ALL
