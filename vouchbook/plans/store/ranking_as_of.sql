WITH days(as_of) AS (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01'), (DATE '2024-04-01')),
standing AS (
    SELECT * FROM days JOIN states ON changed_at IS NULL OR changed_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, referral_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT as_of, nombre_del_cliente_referidor, count(*) AS cuenta,
    row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, nombre_del_cliente_referidor) AS place
FROM standing
WHERE NOT is_deleted AND suscripcion_status = 'activa' AND nombre_del_cliente_referidor IS NOT NULL
GROUP BY as_of, nombre_del_cliente_referidor
QUALIFY place <= 100
