WITH calendar AS (
    SELECT unnest(generate_series(min(created)::DATE, max(created)::DATE, INTERVAL 1 DAY))::DATE AS created_day
    FROM sheet
),
debuts AS (
    SELECT min(created)::DATE AS debut FROM sheet
    WHERE nombre_del_cliente_referidor IS NOT NULL GROUP BY nombre_del_cliente_referidor
),
daily AS (
    SELECT created_day, (SELECT count(*) FROM sheet WHERE created::DATE = created_day) AS n_rows,
        (SELECT count(*) FROM debuts WHERE debut = created_day) AS n_new_referrers
    FROM calendar
)
SELECT created_day, n_rows, sum(n_rows) OVER (ORDER BY created_day ROWS 6 PRECEDING)::BIGINT AS n_last_7_days,
    sum(n_rows) OVER (ORDER BY created_day)::BIGINT AS n_to_date, n_new_referrers
FROM daily
