-- uses: current_summaries
SELECT location_id, source_code, is_competitor, count(*) AS ct,
    avg(num_ratings) AS avg_num_ratings, avg(overall_rating) AS avg_rating
FROM (SELECT DISTINCT * FROM location_urls) LEFT JOIN current_summaries USING (url)
GROUP BY location_id, source_code, is_competitor
