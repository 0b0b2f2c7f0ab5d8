SELECT *, row_number() OVER (PARTITION BY created_month ORDER BY cuenta DESC, nombre_del_cliente_referidor) AS place,
    cuenta / sum(cuenta) OVER (PARTITION BY created_month) AS month_share
FROM (
    SELECT date_trunc('month', created)::DATE AS created_month, nombre_del_cliente_referidor, count(*) AS cuenta
    FROM sheet WHERE created IS NOT NULL AND nombre_del_cliente_referidor IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
