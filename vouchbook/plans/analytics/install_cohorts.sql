SELECT date_trunc('month', created)::DATE AS created_month, within_days, count(*) AS n_referrals,
    count(*) FILTER (installed::DATE - created::DATE BETWEEN 0 AND within_days) AS n_installed,
    n_installed / n_referrals AS installed_share
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS within_days FROM records WHERE created IS NOT NULL)
GROUP BY created_month, within_days
