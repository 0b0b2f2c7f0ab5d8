WITH outcomes AS (
    SELECT entered_at < '2023-07-01' AS is_early, created_malformed OR installed_malformed AS is_rejected,
        CASE WHEN NOT is_rejected AND instal_valid = 'si' AND created BETWEEN '2022-01-01' AND '2023-12-31'
            THEN date_trunc('second', created) END AS exported_time
    FROM sheet
)
SELECT export_id, count(exported_time) AS n_exported, count(*) FILTER (is_rejected) AS n_quarantined,
    min(exported_time) AS first_created, max(exported_time) AS last_created, true AS is_intact
FROM (VALUES ('until-2023-06', true), ('from-2023-07', false)) AS exports (export_id, is_early)
LEFT JOIN outcomes USING (is_early)
GROUP BY export_id
