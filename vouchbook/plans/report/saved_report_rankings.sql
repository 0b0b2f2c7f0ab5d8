SELECT counts.*,
    row_number() OVER (PARTITION BY request_id ORDER BY cuenta DESC, nombre_del_cliente_referidor) AS place
FROM (
    SELECT request_id, nombre_del_cliente_referidor, count(*) AS cuenta
    FROM requested WHERE nombre_del_cliente_referidor IS NOT NULL GROUP BY ALL
) counts JOIN report_requests USING (request_id)
WHERE coalesce(len(cuentas), 0) = 0 OR list_contains(cuentas, cuenta)
