WITH waits AS (
    SELECT created::DATE AS since, coalesce(installed::DATE, 'infinity') AS until FROM records
    WHERE suscripcion_id IS NOT NULL AND created IS NOT NULL AND NOT installed_malformed
),
calendar AS (SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS backlog_day FROM waits)
SELECT backlog_day, count(since) AS n_waiting, count(*) FILTER (backlog_day - since > 30) AS n_overdue,
    avg(backlog_day - since) AS mean_wait_days
FROM calendar LEFT JOIN waits ON since <= backlog_day AND backlog_day < until
GROUP BY backlog_day
