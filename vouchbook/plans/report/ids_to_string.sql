SELECT referral_id, phone_text AS phone_referido, codigo_referidos::VARCHAR AS codigo_referidos,
    coalesce(phone_text || if(phone_text LIKE '%.%', '', '.0'), 'nan') AS phone_legacy,
    coalesce(codigo_referidos::VARCHAR, 'nan') AS codigo_legacy
FROM sheet
