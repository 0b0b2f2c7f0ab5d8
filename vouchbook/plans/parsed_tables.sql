WITH
-- Terms that every statement may use. "person" is a usable phone as a number.
texts AS (
    SELECT *, [trim(created_referido, ' '), trim(instalaciones_tiempo_kustomer, ' ')] AS date_texts
    FROM (SELECT * FROM referrals UNION ALL BY NAME SELECT * FROM referral_changes)
),
times AS (
    SELECT *, list_transform(date_texts, lambda t: CASE
        WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
            AND t NOT LIKE '0000%'
        THEN TRY_CAST(t AS TIMESTAMP) END) AS dates
    FROM texts
),
parsed AS (
    SELECT * EXCLUDE (date_texts, dates),
        dates[1] AS created,
        dates[2] AS installed,
        dates[1] IS NULL AND coalesce(date_texts[1], '') <> '' AS created_malformed,
        dates[2] IS NULL AND coalesce(date_texts[2], '') <> '' AS installed_malformed,
        CASE WHEN NOT isfinite(phone_referido) THEN NULL
            WHEN phone_referido = 0 THEN '0'
            WHEN phone_referido::VARCHAR LIKE '%e+%' THEN TRY_CAST(phone_referido::VARCHAR AS DECIMAL(38, 0))::VARCHAR
            WHEN phone_referido::VARCHAR LIKE '%e-%' THEN rtrim(phone_referido::VARCHAR::DECIMAL(38, 36)::VARCHAR, '0')
            ELSE regexp_replace(phone_referido::VARCHAR, '\.0$', '') END AS phone_text,
        CASE WHEN phone_referido BETWEEN 1e6 AND 1e15 - 1 AND phone_referido = floor(phone_referido)
            AND phone_referido <> 999999999999 THEN TRY_CAST(phone_referido AS BIGINT) END AS person
    FROM times
),
sheet AS (SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM parsed WHERE change_id IS NULL),
records AS (SELECT DISTINCT * FROM sheet),
states AS (SELECT DISTINCT * REPLACE (coalesce(is_deleted, false) AS is_deleted) FROM parsed),
live_records AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND NOT is_deleted
),
admitted AS (
    SELECT referral_id, nombre_del_cliente_referidor, created AS created_referido,
        installed AS instalaciones_tiempo_kustomer, phone_text AS phone_referido,
        codigo_referidos::VARCHAR AS codigo_referidos, suscripcion_status, instal_valid, state_stepper,
        nombre_referido, suscripcion_id, site_id, canal, notas, entered_at
    FROM sheet
    WHERE NOT created_malformed AND NOT installed_malformed
),
in_default_range AS (
    SELECT * FROM admitted WHERE created_referido <= (SELECT max(created_referido)::DATE FROM admitted)
),
requested AS (
    SELECT request_id, admitted.*
    FROM admitted JOIN report_requests
        ON created_referido >= coalesce(start_date, DATE '0001-01-01')
        AND created_referido <= coalesce(end_date, (SELECT max(created_referido)::DATE FROM admitted))
    WHERE (coalesce(len(statuses), 0) = 0 OR list_position(statuses, suscripcion_status) > 0)
        AND (coalesce(len(installs), 0) = 0 OR list_position(installs, instal_valid) > 0)
        AND (coalesce(len(site_states), 0) = 0 OR list_position(site_states, state_stepper) > 0)
),
holders AS (
    SELECT *, CASE WHEN digits BETWEEN 1e6 AND 1e15 - 1 AND digits <> 999999999999 THEN digits END AS person
    FROM (SELECT *, TRY_CAST(regexp_replace(phone, '[^0-9]', '', 'g') AS BIGINT) AS digits FROM subscriptions)
),
folded_names AS (
    SELECT nombre_del_cliente_referidor AS spelling, count(*) AS n,
        trim(regexp_replace(lower(strip_accents(spelling)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS name_key
    FROM referrals GROUP BY spelling HAVING name_key <> ''
),
links AS (
    SELECT r.codigo_referidos AS referrer, s.codigo_referidos AS referred, min(referral_id) AS first_referral
    FROM referrals r JOIN subscriptions s USING (suscripcion_id)
    WHERE referrer <> referred GROUP BY ALL
),
customers AS (SELECT referrer AS code FROM links UNION SELECT referred FROM links),
sponsors AS (SELECT referred AS code, arg_min(referrer, first_referral) AS sponsor FROM links GROUP BY ALL)
