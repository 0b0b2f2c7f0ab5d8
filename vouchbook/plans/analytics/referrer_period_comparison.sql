SELECT *, if(cuenta_before > 0, rank() OVER (ORDER BY cuenta_before DESC), NULL) AS rank_before,
    if(cuenta_after > 0, rank() OVER (ORDER BY cuenta_after DESC), NULL) AS rank_after,
    (cuenta_after - cuenta_before) / nullif(cuenta_before, 0) AS growth
FROM (
    SELECT nombre_del_cliente_referidor, count(*) FILTER (created < '2023-10-01') AS cuenta_before,
        count(*) FILTER (created >= '2023-10-01') AS cuenta_after
    FROM sheet
    WHERE created >= '2023-07-01' AND created < '2024-01-01' AND nombre_del_cliente_referidor IS NOT NULL
    GROUP BY ALL)
