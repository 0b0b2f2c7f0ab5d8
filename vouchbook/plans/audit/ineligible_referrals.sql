SELECT referral_id, r.codigo_referidos,
    bool_or((r.codigo_referidos = s.codigo_referidos) IS TRUE) AS is_self,
    bool_or((started_at < created AND (cancelled_at IS NULL OR cancelled_at > created)) IS TRUE) AS was_customer
FROM records r JOIN holders s USING (person)
GROUP BY ALL
HAVING is_self OR was_customer
