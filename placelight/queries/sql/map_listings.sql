-- uses: known_url_profile, location_profile
SELECT location_id, source_code, url, is_competitor, industry, weight, num_ratings,
    num_display_ratings, overall_rating, created_date
FROM known_url_profile
WHERE starts_with(source_code, 'MAPS')
    AND location_id IN (SELECT location_id FROM location_profile)
    AND url IN (SELECT url FROM rating_summaries)
