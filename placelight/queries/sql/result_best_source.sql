-- uses: result_cleanup, result_urls, result_locations, domain_weights
WITH weighted AS (
    SELECT result_id, coalesce(d.dom_src, '') AS dom_src, coalesce(d.dom_wgt, 0) AS dom_wgt,
        if(c.is_map = 1, coalesce(m.dom_wgt, 0), 0) AS map_wgt
    FROM result_cleanup c
    JOIN result_urls u USING (result_id)
    JOIN result_locations l USING (result_id)
    LEFT JOIN domain_weights d
        ON d.industry = l.industry AND d.country_lookup = l.country AND d.domain = u.domain
    LEFT JOIN domain_weights m
        ON m.industry = l.industry AND m.country_lookup = l.country AND m.domain = 'atlas.example'
)
SELECT *, if(map_wgt > dom_wgt, 'MAPS_PLACES', dom_src) AS top_src FROM weighted
