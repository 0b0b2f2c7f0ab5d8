SELECT referral_id, nombre_del_cliente_referidor, created AS created_referido,
    installed AS instalaciones_tiempo_kustomer, phone_text AS phone_referido,
    codigo_referidos::VARCHAR AS codigo_referidos, suscripcion_status, instal_valid, state_stepper,
    change_id AS last_change_id
FROM live_records
