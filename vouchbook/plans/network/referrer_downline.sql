WITH RECURSIVE climbs(ancestor, passed) AS (
    SELECT sponsor, [code] FROM sponsors
    UNION ALL
    SELECT sponsor, list_append(passed, ancestor) FROM climbs JOIN sponsors ON code = ancestor
    WHERE NOT list_contains(passed, sponsor)
)
SELECT ancestor AS codigo_referidos, count(*) FILTER (len(passed) = 1) AS n_direct, count(*) AS n_downline,
    max(len(passed))::INT AS n_levels
FROM climbs GROUP BY ancestor
