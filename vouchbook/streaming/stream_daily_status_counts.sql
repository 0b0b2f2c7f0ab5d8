SELECT created::DATE AS created_day, suscripcion_status, count(*) AS n_rows,
    count(*) FILTER (entered_at > created + INTERVAL 48 HOUR) AS n_late
FROM sheet WHERE created IS NOT NULL GROUP BY ALL
