SELECT grouping(suscripcion_status) = 1 AS all_statuses, grouping(instal_valid) = 1 AS all_installs,
    grouping(state_stepper) = 1 AS all_states, suscripcion_status, instal_valid, state_stepper,
    count(*) AS n_rows, count(DISTINCT nombre_del_cliente_referidor) AS n_referrers
FROM referrals
GROUP BY CUBE (suscripcion_status, instal_valid, state_stepper)
HAVING n_rows > 0
