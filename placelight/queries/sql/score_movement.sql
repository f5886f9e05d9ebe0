-- uses: search_scores
SELECT location_id, search_term_type, term, search_date, serp_score,
    lag(search_date) OVER series AS prev_date, lag(serp_score) OVER series AS prev_score,
    serp_score - lag(serp_score) OVER series AS movement
FROM search_scores
WHERE location_id IS NOT NULL AND search_date IS NOT NULL AND serp_score IS NOT NULL
WINDOW series AS (PARTITION BY location_id, search_term_type, term ORDER BY search_date)
