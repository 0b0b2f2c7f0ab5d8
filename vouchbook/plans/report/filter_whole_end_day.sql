SELECT referral_id, nombre_del_cliente_referidor, created AS created_referido,
    created <= '2023-03-31' AS in_midnight_range
FROM sheet
WHERE created::DATE BETWEEN '2023-03-01' AND '2023-03-31'
