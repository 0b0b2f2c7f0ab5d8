SELECT person::VARCHAR AS phone_referido, referral_id, created AS created_referido, nombre_referido,
    nombre_del_cliente_referidor, codigo_referidos, count(*) OVER (PARTITION BY person) AS n_referrals,
    count(DISTINCT codigo_referidos) OVER (PARTITION BY person) AS n_codes
FROM records
WHERE person IS NOT NULL AND created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person ORDER BY created, referral_id) = 1
