WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, place AS first_word,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place <= n - 7
),
repeats AS (
    SELECT doc_id, count(DISTINCT first_word + later) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS places(later)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(lower(raw), '[^ \t-\r]+') AS line
    FROM (SELECT doc_id, source, md5(body) AS page, unnest(string_split(body, chr(10))) AS raw FROM texts)
    WHERE len(line) > 0
),
judged_lines AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, line) > 4 AS is_frequent
    FROM lines
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT raw) AS again, count(*) FILTER (is_frequent) AS lost_lines,
        sum(len(line)) FILTER (is_frequent) AS lost_words
    FROM judged_lines GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(again, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(lost_words, 0) <= 70 * n_words AS kept,
    100 * coalesce(lost_words, 0) > 70 * n_words AS depleted,
    coalesce(lost_lines, 0) AS n_lines_removed,
    coalesce(lost_words, 0)::BIGINT AS n_words_removed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
