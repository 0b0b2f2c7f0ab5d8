SELECT * FROM admitted WHERE suscripcion_status = 'cancelada' OR suscripcion_status IS NULL
