SELECT request_id, count(referral_id) AS n_rows, count(DISTINCT referral_id) AS n_referrals,
    min(created_referido)::DATE AS first_day, max(created_referido)::DATE AS last_day
FROM report_requests LEFT JOIN requested USING (request_id)
WHERE wants_export
GROUP BY request_id
