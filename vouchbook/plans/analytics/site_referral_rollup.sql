SELECT CASE grouping(city, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'city' ELSE 'total' END AS area_level,
    city, site_id, count(referral_id) AS n_referrals, count(DISTINCT codigo_referidos) AS n_referrers,
    count(*) FILTER (instal_valid = 'si') AS n_valid, sum(homes_once)::BIGINT AS homes,
    if(sum(homes_once) > 0, n_valid / sum(homes_once), NULL) AS valid_per_home
FROM (
    SELECT *, if(row_number() OVER (PARTITION BY site_id) = 1, homes, NULL) AS homes_once
    FROM sites LEFT JOIN records USING (site_id))
GROUP BY ROLLUP (city, site_id)
