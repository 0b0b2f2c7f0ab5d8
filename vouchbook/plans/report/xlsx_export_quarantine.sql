SELECT if(entered_at < '2023-07-01', 'until-2023-06', 'from-2023-07') AS export_id, referral_id, created_referido,
    instalaciones_tiempo_kustomer,
    concat_ws('; ', CASE WHEN created_malformed THEN 'malformed date in created_referido' END,
        CASE WHEN installed_malformed THEN 'malformed date in instalaciones_tiempo_kustomer' END) AS quarantine_reason
FROM sheet
WHERE created_malformed OR installed_malformed
