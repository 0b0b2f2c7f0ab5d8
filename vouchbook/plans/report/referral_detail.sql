SELECT * FROM admitted
WHERE created_referido BETWEEN '2023-01-01' AND '2023-06-30'
    AND (suscripcion_status IN ('activa', 'cancelada') OR suscripcion_status IS NULL)
    AND (instal_valid = 'si' OR instal_valid IS NULL)
    AND state_stepper IN ('instalado', 'agendado')
