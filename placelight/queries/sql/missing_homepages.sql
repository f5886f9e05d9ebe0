-- uses: location_profile, result_locations, result_urls, homepage_parts
SELECT l.location_id, l.location_name, l.web, p.industry, h.hp_domain AS domain
FROM locations l
JOIN location_profile p ON p.location_id = l.location_id
LEFT JOIN homepage_parts h ON h.web = l.web
WHERE l.location_id IN (SELECT location_id FROM result_locations)
    AND NOT EXISTS (
        SELECT 1 FROM result_locations r JOIN result_urls u USING (result_id)
        WHERE r.location_id = l.location_id AND u.url_noslash = trim(l.web, ' '))
