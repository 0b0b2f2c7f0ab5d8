WITH stages(stage_no, stage) AS (
    VALUES (0, 'all'), (1, 'validated'), (2, 'date_range'), (3, 'status'),
        (4, 'install'), (5, 'site_state'), (6, 'named')
),
reached AS (
    SELECT nombre_del_cliente_referidor, CASE
        WHEN created_malformed OR installed_malformed THEN 0
        WHEN (created BETWEEN '2023-01-01' AND '2023-06-30') IS NOT TRUE THEN 1
        WHEN (suscripcion_status IN ('activa', 'pausada')) IS NOT TRUE THEN 2
        WHEN instal_valid IS DISTINCT FROM 'si' THEN 3
        WHEN state_stepper <> 'instalado' THEN 4
        WHEN nombre_del_cliente_referidor IS NULL THEN 5
        ELSE 6 END AS last_stage
    FROM sheet
)
SELECT stage_no, stage, count(last_stage) AS n_rows, count(DISTINCT nombre_del_cliente_referidor) AS n_referrers
FROM stages LEFT JOIN reached ON last_stage >= stage_no
GROUP BY ALL
