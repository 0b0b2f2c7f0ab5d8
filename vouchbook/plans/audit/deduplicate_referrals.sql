SELECT min(referral_id) AS referral_id, codigo_referidos, count(DISTINCT referral_id) AS n_records, count(*) AS n_rows
FROM sheet WHERE codigo_referidos IS NOT NULL AND person IS NOT NULL GROUP BY codigo_referidos, person
UNION ALL
SELECT referral_id, codigo_referidos, 1, count(*)
FROM sheet WHERE codigo_referidos IS NULL OR person IS NULL GROUP BY referral_id, codigo_referidos
