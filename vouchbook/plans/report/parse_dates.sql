SELECT referral_id, created AS created_referido, installed AS instalaciones_tiempo_kustomer,
    created_malformed, installed_malformed
FROM sheet
