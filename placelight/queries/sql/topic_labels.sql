SELECT unit_id, topic, CAST(count(*) OVER (PARTITION BY unit_id) AS INTEGER) AS n_topics,
    count(*) OVER (PARTITION BY topic) AS topic_units
FROM (SELECT DISTINCT unit_id, unnest(string_split(topics, chr(10))) AS topic FROM labelled_reviews)
WHERE topic <> ''
