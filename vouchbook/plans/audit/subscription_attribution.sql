SELECT s.suscripcion_id, referral_id, r.codigo_referidos,
    count(referral_id) OVER (PARTITION BY s.suscripcion_id) AS n_candidates,
    if(referral_id IS NULL, NULL, r.suscripcion_id IS NOT DISTINCT FROM s.suscripcion_id) AS is_linked
FROM holders s
LEFT JOIN records r ON r.person = s.person AND created BETWEEN started_at - INTERVAL 30 DAY AND started_at
QUALIFY row_number() OVER (PARTITION BY s.suscripcion_id ORDER BY created DESC, referral_id DESC) = 1
