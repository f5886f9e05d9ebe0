-- uses: current_summaries
SELECT url, summary_id, num_ratings, num_display_ratings, num_scored_ratings, overall_rating,
    created_date, n_versions
FROM current_summaries
JOIN (SELECT url, count(*) AS n_versions FROM rating_summaries GROUP BY url) USING (url)
