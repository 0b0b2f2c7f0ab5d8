WITH exported AS (
    -- The texts that read back as missing.
    SELECT *, ['', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
    FROM admitted
    WHERE created_referido BETWEEN '2022-01-01' AND '2023-12-31' AND instal_valid = 'si'
)
SELECT * EXCLUDE (missing) REPLACE (
    date_trunc('second', created_referido) AS created_referido,
    date_trunc('second', instalaciones_tiempo_kustomer) AS instalaciones_tiempo_kustomer,
    date_trunc('second', entered_at) AS entered_at,
    if(nombre_del_cliente_referidor IN missing, NULL, nombre_del_cliente_referidor) AS nombre_del_cliente_referidor,
    if(suscripcion_status IN missing, NULL, suscripcion_status) AS suscripcion_status,
    if(state_stepper IN missing, NULL, state_stepper) AS state_stepper,
    if(nombre_referido IN missing, NULL, nombre_referido) AS nombre_referido,
    if(canal IN missing, NULL, canal) AS canal,
    if(notas IN missing, NULL, notas) AS notas)
FROM exported
