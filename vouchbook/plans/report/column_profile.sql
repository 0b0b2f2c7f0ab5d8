WITH names AS (
    SELECT unnest(['nombre_del_cliente_referidor', 'created_referido', 'instalaciones_tiempo_kustomer',
        'phone_referido', 'codigo_referidos', 'suscripcion_status', 'instal_valid', 'state_stepper']) AS column_name,
        unnest(range(8)) AS position
),
frequencies AS (
    SELECT position, value, count(*) AS n
    FROM (
        SELECT unnest(range(8)) AS position,
            unnest([nombre_del_cliente_referidor, created_referido, instalaciones_tiempo_kustomer,
                phone_text, codigo_referidos::VARCHAR, suscripcion_status, instal_valid, state_stepper]) AS value
        FROM sheet)
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS n_blank,
    count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count,
    max(length(value))::INT AS max_length
FROM names LEFT JOIN frequencies USING (position)
GROUP BY column_name
