SELECT nombre_del_cliente_referidor, count(*) AS cuenta,
    row_number() OVER (ORDER BY count(*) DESC, nombre_del_cliente_referidor) AS place
FROM admitted
WHERE created_referido BETWEEN '2022-07-01' AND '2023-11-30'
    AND suscripcion_status IN ('activa', 'pausada') AND instal_valid = 'si'
    AND nombre_del_cliente_referidor IS NOT NULL
GROUP BY nombre_del_cliente_referidor
