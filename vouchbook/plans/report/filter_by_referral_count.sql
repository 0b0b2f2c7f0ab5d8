SELECT nombre_del_cliente_referidor, count(*) AS cuenta
FROM in_default_range WHERE nombre_del_cliente_referidor IS NOT NULL
GROUP BY ALL HAVING cuenta IN (2, 5, 10)
