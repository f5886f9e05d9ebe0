-- uses: map_listings
SELECT location_id, is_competitor, industry, count(*) AS ct, avg(weight) AS weight,
    avg(num_ratings) AS num_ratings, avg(num_display_ratings) AS num_display_ratings,
    avg(overall_rating) AS overall_rating, max(created_date) AS created_date
FROM map_listings
GROUP BY location_id, is_competitor, industry
