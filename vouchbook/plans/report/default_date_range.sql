SELECT min(created_referido)::DATE::TIMESTAMP AS start_date, max(created_referido)::DATE::TIMESTAMP AS end_date
FROM admitted
