SELECT date_trunc('month', created_referido)::DATE AS created_month, count(*) AS n_rows_before, count(*) AS n_rows_after
FROM admitted GROUP BY ALL
