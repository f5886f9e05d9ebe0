WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM placed_words
),
repeated_windows AS (
    SELECT row_no, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS covered FROM repeated_windows)
    GROUP BY row_no
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN repeats USING (row_no)
),
ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 30 * n_words)::BIGINT
        + 8 * (100 * n_capitals > 60 * n_letters)::BIGINT
        + 16 * (100 * n_letters < 40 * word_chars)::BIGINT
        + 32 * (2 * word_chars < 3 * n_words OR word_chars > 30 * n_words)::BIGINT
        + 64 * (100 * n_dup_lines > 30 * n_lines)::BIGINT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failed_bits & 3) <> 0 AS base_failed, (failed_bits & 63) = 0 AS kept,
    failed_bits, 2 AS policy_version
FROM ledger
