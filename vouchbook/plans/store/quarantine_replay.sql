WITH held AS (
    SELECT referral_id, count(*) AS n, [created, installed] AS known,
        [trim(created_referido, ' '), trim(instalaciones_tiempo_kustomer, ' ')] AS written
    FROM sheet WHERE created_malformed OR installed_malformed GROUP BY ALL
),
repaired AS (
    SELECT *, list_transform(written, lambda t, i: CASE
        WHEN known[i] IS NOT NULL OR regexp_matches(t, '^0000[-/]|/0000$') THEN known[i]
        WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
        WHEN regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(t, '%Y/%m/%d')
        WHEN regexp_full_match(t, '\d{5}') THEN DATE '1899-12-30' + TRY_CAST(t AS INT)
        ELSE TRY_CAST(regexp_extract(
            t, '^(\d{4}-\d{1,2}-\d{1,2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)(Z|[+-]\d\d:\d\d)$', 1
        ) AS TIMESTAMP) END) AS dates
    FROM held
),
judged AS (SELECT *, list_count(dates) = len([t FOR t IN written IF t <> '']) AS is_restored FROM repaired)
SELECT referral_id, if(is_restored, 'restored', 'quarantined') AS outcome,
    if(is_restored, n, 0) AS n_stored, if(is_restored, 0, n) AS n_quarantined,
    if(is_restored, dates[1], NULL) AS created_referido,
    if(is_restored, dates[2], NULL) AS instalaciones_tiempo_kustomer
FROM judged
