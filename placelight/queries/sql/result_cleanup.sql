-- uses: unique_results
SELECT result_id,
    CAST(tenant_id AS VARCHAR) || '_' || location_code AS location_key,
    CASE WHEN r.has_map THEN 1 ELSE 0 END AS has_map,
    CASE WHEN r.has_map OR map_link IS NOT NULL THEN 1 ELSE 0 END AS is_map,
    coalesce(r.indent_count, 0) AS indent_count,
    coalesce(rating, review_link_text) AS rating_raw,
    CASE WHEN trim(rating, ' ') = '' OR contains(rating, 'No') THEN 0
        WHEN regexp_full_match(trim(rating, ' '), '[0-9]+(\.[0-9]+)?')
        THEN CAST(trim(rating, ' ') AS DOUBLE) END AS rating_num,
    CASE WHEN trim(review_link_text, ' ') = '' OR contains(review_link_text, 'No') THEN 0
        WHEN regexp_full_match(trim(review_link_text, ' '), '[0-9]+(\.[0-9]+)?')
        THEN CAST(trim(review_link_text, ' ') AS DOUBLE) END AS reviews_num
FROM unique_results r
