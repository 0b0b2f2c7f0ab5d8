WITH timed AS (
    SELECT *, created > lag(created) OVER (PARTITION BY codigo_referidos ORDER BY created) + INTERVAL 10 MINUTE AS pause
    FROM records WHERE codigo_referidos IS NOT NULL AND created > created::DATE
),
runs AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY codigo_referidos ORDER BY created) AS run FROM timed)
SELECT codigo_referidos, min(created) AS burst_start, max(created) AS burst_end, count(*) AS n_referrals,
    count(DISTINCT person) AS n_phones
FROM runs GROUP BY codigo_referidos, run HAVING n_referrals >= 5
