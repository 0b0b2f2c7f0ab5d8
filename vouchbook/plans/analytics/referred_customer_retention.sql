WITH cells AS (
    SELECT is_referred, unnest([30, 90, 180, 365]) AS after_days FROM (VALUES (true), (false)) v(is_referred)
),
sound AS (
    SELECT *, EXISTS (FROM referrals r WHERE r.suscripcion_id = s.suscripcion_id) AS was_referred
    FROM subscriptions s WHERE started_at <= coalesce(cancelled_at, started_at)
)
SELECT is_referred, after_days, count(started_at) AS n_observed,
    count(started_at) FILTER (cancelled_at IS NULL OR cancelled_at > started_at + to_days(after_days)) AS n_retained,
    n_retained / nullif(n_observed, 0) AS retained_share
FROM cells LEFT JOIN sound ON was_referred = is_referred AND started_at + to_days(after_days) <= '2024-01-01'
GROUP BY is_referred, after_days
