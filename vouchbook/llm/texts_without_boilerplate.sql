WITH lines AS (
    SELECT *, regexp_extract_all(lower(raw), '[^ \t-\r]+') AS line
    FROM (
        SELECT doc_id, site, page, unnest(parts) AS raw, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT doc_id, string_split(text, chr(10)) AS parts, [source] AS site, md5(text) AS page
            FROM documents
        )
    )
),
judged AS (
    SELECT *, len(line) > 0 AND count(DISTINCT site) OVER (PARTITION BY line) >= 10
        AND count(DISTINCT page) OVER (PARTITION BY line) >= 10 AS goes
    FROM lines
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(raw, chr(10) ORDER BY place) FILTER (NOT goes), '') AS rest,
        count(*) FILTER (goes) AS lost_lines, sum(len(line)) FILTER (goes) AS lost_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(lost_lines, 0) AS n_lines_removed,
    coalesce(lost_words, 0)::BIGINT AS n_words_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
