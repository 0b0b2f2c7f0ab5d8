WITH effective AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY referral_id, changed_at ORDER BY change_id DESC) = 1
),
marked AS (
    SELECT *, lead(changed_at) OVER history AS next_at,
        lag(is_deleted, 1, true) OVER history
            OR lag(suscripcion_status) OVER history IS DISTINCT FROM suscripcion_status AS starts_run
    FROM effective WINDOW history AS (PARTITION BY referral_id ORDER BY changed_at NULLS FIRST)
),
numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY referral_id ORDER BY changed_at NULLS FIRST)::INT AS version_no
    FROM marked WHERE NOT is_deleted
)
SELECT referral_id, version_no, suscripcion_status,
    if(count(changed_at) = count(*), min(changed_at), NULL) AS valid_from,
    if(count(next_at) = count(*), max(next_at), NULL) AS valid_to
FROM numbered GROUP BY ALL
