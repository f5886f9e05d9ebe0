SELECT * FROM rating_summaries
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY created_date DESC NULLS LAST, summary_id DESC) = 1
