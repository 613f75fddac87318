-- Weekly rows failing validation with the first failing check and its text.
WITH c AS (
    SELECT place_id, feed_file, delivered_at, visits_by_day, range_start, range_end,
        CASE WHEN regexp_full_match(visits_by_day,
            '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
            THEN try_cast(visits_by_day AS BIGINT[]) END AS v,
        CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
            THEN try_cast(range_start AS TIMESTAMPTZ) END AS s,
        CASE WHEN regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
            THEN try_cast(range_end AS TIMESTAMPTZ) END AS e
    FROM weekly_patterns),
r AS (
    SELECT *, CASE WHEN v IS NULL THEN 'visits' WHEN s IS NULL THEN 'range_start'
                   WHEN e IS NULL THEN 'range_end' END AS reason
    FROM c)
SELECT place_id, feed_file, delivered_at, reason,
    CASE reason WHEN 'visits' THEN visits_by_day WHEN 'range_start' THEN range_start ELSE range_end END AS raw_value
FROM r WHERE reason IS NOT NULL
