WITH lists AS (
    SELECT codigo_referidos AS code, person, count(*) OVER (PARTITION BY codigo_referidos) AS size
    FROM sheet WHERE person IS NOT NULL GROUP BY codigo_referidos, person
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_shared, a.size AS n_a, b.size AS n_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM lists a JOIN lists b ON a.person = b.person AND a.code < b.code
GROUP BY a.code, b.code, a.size, b.size HAVING n_shared >= 2
