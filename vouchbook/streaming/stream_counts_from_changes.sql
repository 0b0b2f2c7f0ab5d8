SELECT nombre_del_cliente_referidor, count(*) AS cuenta, count(*) FILTER (suscripcion_status = 'activa') AS n_active
FROM live_records WHERE nombre_del_cliente_referidor IS NOT NULL GROUP BY ALL
