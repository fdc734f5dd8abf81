-- A document is kept unless it is short, repetitive, or mostly its source's boilerplate.
WITH texts AS (
    SELECT
        doc_id,
        source,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS parts
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM texts
),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER eight AS run
    FROM words
    WINDOW eight AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY i <= n_words - 7
),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT
        *,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS key
    FROM (SELECT doc_id, source, md5(body) AS version, unnest(parts) AS line FROM texts)
    WHERE len(key) > 0
),
counted AS (
    SELECT
        *,
        count(DISTINCT version) OVER (PARTITION BY source, key) AS holders,
        count(DISTINCT version) OVER (PARTITION BY source) AS host_documents
    FROM lines
),
by_document AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (holders > greatest(4, 0.002 * host_documents)) AS n_boilerplate_lines,
        sum(len(key)) FILTER (holders <= greatest(4, 0.002 * host_documents)) AS n_words_left
    FROM counted
    GROUP BY doc_id
),
signals AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_boilerplate_lines, 0) AS n_boilerplate_lines,
        coalesce(n_words_left, 0)::BIGINT AS n_words_left
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words_left >= 20 AND 100 * n_words_left >= 25 * n_words AS kept,
    n_boilerplate_lines, n_words_left
FROM signals
