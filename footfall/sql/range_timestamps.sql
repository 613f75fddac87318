-- Each distinct start or end text as epoch seconds when it is an ISO date-time with offset or Z.
WITH t AS (
    SELECT range_start AS text FROM weekly_patterns UNION SELECT range_end FROM weekly_patterns)
SELECT text,
    CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
         THEN CAST(epoch(try_cast(text AS TIMESTAMPTZ)) AS BIGINT) END AS epoch_seconds
FROM t WHERE text IS NOT NULL
