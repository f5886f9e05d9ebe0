-- uses: unique_results, current_summaries, result_locations, result_baselines, known_url_match
WITH recorded AS (
    SELECT k.*, s.overall_rating, s.num_ratings, 1 AS present
    FROM location_urls k
    JOIN current_summaries s ON s.url = k.url
    JOIN locations l ON l.location_id = k.location_id
    WHERE l.tenant_id IN (SELECT tenant_id FROM search_results)
), shown AS (
    SELECT location_id, url, src, is_comp, rating, review_link_text, result_rank, 1 AS present
    FROM unique_results
    JOIN result_locations USING (result_id)
    JOIN result_baselines USING (result_id)
    JOIN known_url_match USING (result_id)
    WHERE is_src2 = 1
)
SELECT DISTINCT coalesce(v.location_id, s.location_id) AS location_id,
    if(v.present = 1, v.source_code, s.src) AS source_code,
    coalesce(v.url, s.url) AS url,
    if(v.present = 1, v.is_competitor, s.is_comp) AS is_comp,
    coalesce(v.present, 0) AS in_v, coalesce(s.present, 0) AS in_s,
    v.overall_rating AS rate_v, v.num_ratings AS ct_v,
    s.rating AS rate_s, s.review_link_text AS ct_s, s.result_rank
FROM recorded v FULL JOIN shown s ON s.location_id = v.location_id AND s.url = v.url
