-- uses: topic_labels
WITH units AS (
    SELECT unit_id, list(topic) AS labels,
        (SELECT list_sort(list(DISTINCT topic)) FROM topic_labels) AS classes
    FROM topic_labels
    GROUP BY unit_id
)
SELECT unit_id, classes,
    list_transform(classes, lambda name: if(list_contains(labels, name), 1, 0)) AS target
FROM units
