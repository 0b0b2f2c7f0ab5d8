SELECT cuenta, count(*) AS n_referrers
FROM (
    SELECT count(*) AS cuenta FROM in_default_range
    WHERE suscripcion_status = 'activa' AND nombre_del_cliente_referidor IS NOT NULL
    GROUP BY nombre_del_cliente_referidor)
GROUP BY cuenta
