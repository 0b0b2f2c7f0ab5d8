SELECT date_trunc('month', created_referido)::DATE AS created_month, count(*) AS n_rows,
    count(DISTINCT referral_id) AS n_referrals, count(instalaciones_tiempo_kustomer) AS n_installed,
    min(created_referido) AS first_created, max(created_referido) AS last_created
FROM admitted GROUP BY ALL
