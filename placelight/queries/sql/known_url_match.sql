-- uses: unique_results, result_locations
WITH compared AS (
    SELECT r.result_id, k.url, k.source_code, k.is_competitor,
        coalesce(length(r.url) > 3
            AND (contains(r.url, k.url) OR contains(k.url, r.url)), false) AS by_url,
        coalesce(length(r.map_link) > 3
            AND (contains(r.map_link, k.url) OR contains(k.url, r.map_link)), false) AS by_link
    FROM unique_results r
    JOIN result_locations l USING (result_id)
    JOIN (SELECT DISTINCT * FROM location_urls) k ON k.location_id = l.location_id
    WHERE length(k.url) > 3
), winners AS (
    SELECT *, count(*) OVER (PARTITION BY result_id) AS n
    FROM compared
    WHERE by_url OR by_link
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY by_link DESC, length(url) DESC,
        url, source_code NULLS LAST, is_competitor NULLS LAST) = 1
)
SELECT result_id, coalesce(n, 0) AS n_matches,
    if(n IS NULL, '', source_code) AS src,
    if(n IS NULL, '', is_competitor) AS is_comp,
    if(n IS NULL, 0, 1) AS is_my_src
FROM unique_results LEFT JOIN winners USING (result_id)
