WITH names AS (SELECT name_key, sum(n)::BIGINT AS cuenta FROM folded_names GROUP BY name_key),
-- Two names are one edit apart if they agree on both sides of a gap of at most one character.
gaps AS (
    SELECT name_key, cuenta, left(name_key, cut) AS head,
        unnest([substr(name_key, cut + 1), substr(name_key, cut + 2)]) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name_key))) AS cut FROM names)
)
SELECT DISTINCT a.name_key AS name_a, b.name_key AS name_b, a.cuenta AS cuenta_a, b.cuenta AS cuenta_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.name_key < b.name_key
