-- uses: best_searches
SELECT term, count(*) AS term_ct FROM best_searches GROUP BY term
