WITH RECURSIVE reaches(origin, code) AS (
    SELECT referrer, referred FROM links
    UNION
    SELECT origin, referred FROM reaches JOIN links ON referrer = code
)
SELECT there.origin AS codigo_referidos, min(there.code) AS ring_id, count(*) AS ring_size
FROM reaches there JOIN reaches back ON there.origin = back.code AND there.code = back.origin
GROUP BY there.origin
