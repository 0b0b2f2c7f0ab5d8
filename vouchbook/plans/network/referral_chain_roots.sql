WITH RECURSIVE chains(code, root_code, chain_depth) AS (
    SELECT code, code, 0 FROM customers ANTI JOIN sponsors USING (code)
    UNION ALL
    SELECT sponsors.code, root_code, chain_depth + 1 FROM chains JOIN sponsors ON sponsor = chains.code
)
SELECT code AS codigo_referidos, sponsor AS sponsor_code, root_code, chain_depth
FROM customers LEFT JOIN sponsors USING (code) LEFT JOIN chains USING (code)
