SELECT DISTINCT * FROM search_results
