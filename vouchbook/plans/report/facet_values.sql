SELECT 'suscripcion_status' AS facet, suscripcion_status AS facet_value FROM referrals
UNION SELECT 'instal_valid', instal_valid FROM referrals
UNION SELECT 'state_stepper', state_stepper FROM referrals
