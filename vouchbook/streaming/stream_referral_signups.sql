SELECT referral_id, s.suscripcion_id, r.codigo_referidos, created AS created_referido, started_at
FROM records r JOIN holders s ON r.person = s.person AND started_at BETWEEN created AND created + INTERVAL 30 DAY
