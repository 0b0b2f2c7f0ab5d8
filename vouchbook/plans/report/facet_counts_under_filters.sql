WITH marked AS (
    SELECT *, NOT installed_malformed AND created BETWEEN '2023-01-01' AND '2023-06-30' AS in_range,
        coalesce(suscripcion_status = 'activa', true) AS status_chosen,
        coalesce(instal_valid = 'si', false) AS install_chosen,
        coalesce(state_stepper IN ('instalado', 'agendado'), false) AS state_chosen
    FROM sheet
)
SELECT 'suscripcion_status' AS facet, suscripcion_status AS facet_value,
    count(*) FILTER (in_range AND install_chosen AND state_chosen) AS n_rows, status_chosen AS is_chosen
FROM marked GROUP BY ALL
UNION ALL
SELECT 'instal_valid', instal_valid, count(*) FILTER (in_range AND status_chosen AND state_chosen), install_chosen
FROM marked GROUP BY ALL
UNION ALL
SELECT 'state_stepper', state_stepper, count(*) FILTER (in_range AND status_chosen AND install_chosen), state_chosen
FROM marked GROUP BY ALL
