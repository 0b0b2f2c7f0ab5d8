SELECT codigo_referidos,
    first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS nombre_del_cliente_referidor,
    count(*) AS n_referrals, count(suscripcion_id) AS n_subscribed,
    count(*) FILTER (instal_valid = 'si') AS n_valid,
    count(*) FILTER (suscripcion_status = 'activa') AS n_active,
    count(*) FILTER (suscripcion_status = 'cancelada') AS n_cancelled,
    n_valid / n_referrals AS valid_share, max(created) AS last_created
FROM (
    SELECT *, nombre_del_cliente_referidor AS name, count(*) OVER (PARTITION BY codigo_referidos, name) AS uses
    FROM records WHERE codigo_referidos IS NOT NULL)
GROUP BY codigo_referidos
