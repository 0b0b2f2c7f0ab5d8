SELECT referral_id, s.suscripcion_status, s.instal_valid, b.state_stepper,
    s.suscripcion_status IS DISTINCT FROM r.suscripcion_status OR s.instal_valid IS DISTINCT FROM r.instal_valid
        OR b.state_stepper IS DISTINCT FROM r.state_stepper AS is_stale,
    r.suscripcion_id IS DISTINCT FROM s.suscripcion_id OR r.site_id IS DISTINCT FROM b.site_id AS has_broken_link
FROM records r
LEFT JOIN subscriptions s ON r.suscripcion_id = s.suscripcion_id
LEFT JOIN sites b ON r.site_id = b.site_id
