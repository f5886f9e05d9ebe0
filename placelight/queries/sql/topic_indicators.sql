-- uses: topic_labels
SELECT unit_id, comment_text,
    max(1) FILTER (topic = 'billing') AS billing,
    max(1) FILTER (topic = 'booking') AS booking,
    max(1) FILTER (topic = 'diagnosis') AS diagnosis,
    max(1) FILTER (topic = 'family_medical_history') AS family_medical_history,
    max(1) FILTER (topic = 'front_desk') AS front_desk,
    max(1) FILTER (topic = 'hygiene') AS hygiene,
    max(1) FILTER (topic = 'manner') AS manner,
    max(1) FILTER (topic = 'medical_history') AS medical_history,
    max(1) FILTER (topic = 'parking') AS parking,
    max(1) FILTER (topic = 'waiting') AS waiting,
    CAST(count(*) FILTER (topic NOT IN ('billing', 'booking', 'diagnosis', 'family_medical_history',
        'front_desk', 'hygiene', 'manner', 'medical_history', 'parking', 'waiting')) AS INTEGER)
        AS n_other
FROM labelled_reviews LEFT JOIN topic_labels USING (unit_id)
GROUP BY unit_id, comment_text
