WITH waits AS (
    SELECT state_stepper, canal, (installed::DATE - created::DATE)::INT AS days, if(days >= 0, days, NULL) AS sound
    FROM records WHERE days IS NOT NULL
),
sorted AS (
    SELECT state_stepper, canal, count(*) - count(sound) AS n_negative, count(sound) AS n_installed,
        avg(sound) AS mean_days, list(sound ORDER BY sound NULLS LAST) AS ascending
    FROM waits GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(n_installed + 1) // 2] AS median_days,
    ascending[(9 * n_installed + 9) // 10] AS p90_days, ascending[n_installed] AS max_days
FROM sorted
