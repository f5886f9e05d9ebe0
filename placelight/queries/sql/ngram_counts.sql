-- uses: topic_labels, stop_words
WITH texts AS (
    SELECT unit_id, lower(coalesce(comment_text, '')) AS body,
        (SELECT words FROM stop_words) AS stops
    FROM labelled_reviews WHERE unit_id IN (SELECT unit_id FROM topic_labels)
), units AS (
    SELECT unit_id, list_filter(regexp_extract_all(body, '[\p{L}\p{N}_]+'),
        lambda word: length(word) > 1 AND NOT list_contains(stops, word)) AS words
    FROM texts
), counts AS (
    SELECT unit_id, array_to_string(words[place:place + extra], ' ') AS ngram, count(*) AS tf
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM units), range(3) sizes(extra)
    WHERE place + extra <= len(words)
    GROUP BY ALL
), kept AS (
    SELECT ngram, count(*) AS df
    FROM counts
    GROUP BY ngram
    HAVING 20 * count(*) >= (SELECT count(*) FROM units)
        AND 2 * count(*) <= (SELECT count(*) FROM units)
    ORDER BY sum(tf) DESC, ngram
    LIMIT 5000
)
SELECT unit_id, ngram, tf, df FROM counts JOIN kept USING (ngram)
