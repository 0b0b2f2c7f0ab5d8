SELECT nombre_del_cliente_referidor, codigo_referidos, count(*) AS cuenta,
    count(*) OVER (PARTITION BY nombre_del_cliente_referidor) AS n_codes_of_name,
    count(*) OVER (PARTITION BY codigo_referidos) AS n_names_of_code
FROM referrals
WHERE nombre_del_cliente_referidor IS NOT NULL AND codigo_referidos IS NOT NULL
GROUP BY nombre_del_cliente_referidor, codigo_referidos
QUALIFY n_codes_of_name > 1 OR n_names_of_code > 1
