-- Each day's count against those of the same weekday in the eight weeks before, by a self join.
WITH parsed AS (
    SELECT place_id, panel, feed_file, delivered_at, visits_by_day,
        try_cast(range_start[1:10] AS DATE) AS week_start,
        CASE WHEN regexp_full_match(visits_by_day,
            '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
            THEN try_cast(visits_by_day AS BIGINT[]) END AS visits,
        CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
            THEN try_cast(range_start AS TIMESTAMPTZ) END AS s,
        CASE WHEN regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
            THEN try_cast(range_end AS TIMESTAMPTZ) END AS e
    FROM weekly_patterns), current_weeks AS (
    SELECT * FROM parsed WHERE visits IS NOT NULL AND e > s
    QUALIFY row_number() OVER (PARTITION BY place_id, panel, week_start
        ORDER BY delivered_at DESC, feed_file DESC, visits_by_day DESC) = 1), days AS (
    SELECT place_id, week_start + CAST(i AS INTEGER) AS visit_date, n
    FROM (SELECT place_id, week_start, unnest(range(least(7, len(visits)))) AS i, unnest(visits[1:7]) AS n FROM current_weeks)), counts AS (
    SELECT place_id, visit_date, avg(n) AS visits FROM days GROUP BY ALL)
SELECT a.place_id, a.visit_date, a.visits, min(b.visits) AS lowest, max(b.visits) AS highest
FROM counts a JOIN counts b ON a.place_id = b.place_id
    AND a.visit_date - b.visit_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY a.place_id, a.visit_date, a.visits
HAVING count(*) >= 4 AND (a.visits > 2 * max(b.visits) OR a.visits < min(b.visits) / 2)
