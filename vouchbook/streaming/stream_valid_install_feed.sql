SELECT DISTINCT referral_id, nombre_del_cliente_referidor, created_referido, instalaciones_tiempo_kustomer,
    phone_referido, codigo_referidos, suscripcion_status, instal_valid, state_stepper
FROM admitted WHERE created_referido IS NOT NULL AND instal_valid = 'si'
