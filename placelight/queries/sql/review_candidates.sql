SELECT DISTINCT review_id, comment_text
FROM reviews
WHERE industry = 'health-care-physicians'
    AND NOT regexp_matches(lower(location_name),
        'physician|clinic|emergency|center|health|massage|spa|dental|wellness')
    AND NOT regexp_matches(lower(comment_text), 'dental|dentist')
    AND length(comment_text) > 50
    AND tenant_id NOT IN (4634, 3054)
    AND tenant_type <> 'demo'
