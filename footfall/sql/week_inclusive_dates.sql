-- Days each distinct valid start-end range covers, both ends included, by elapsed time.
WITH p AS (
    SELECT DISTINCT range_start, range_end FROM weekly_patterns),
v AS (
    SELECT range_start, range_end,
        CASE WHEN regexp_full_match(substr(range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(range_start, 1, 10) AS DATE) END AS d,
        CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN try_cast(range_start AS TIMESTAMPTZ) END AS s,
        CASE WHEN regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN try_cast(range_end AS TIMESTAMPTZ) END AS e
    FROM p),
k AS (
    SELECT *, CAST(floor((epoch(e) - epoch(s)) / 86400) + 1 AS BIGINT) AS k
    FROM v WHERE d IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL)
SELECT range_start, range_end, [CAST(d + CAST(i AS INTEGER) AS DATE) FOR i IN range(greatest(k, 0))] AS dates,
    CAST(greatest(k, 0) AS INTEGER) AS n_dates
FROM k
