-- The newest usable row of each place, panel and week.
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
        ORDER BY delivered_at DESC, feed_file DESC, visits_by_day DESC) = 1)
SELECT place_id, panel, week_start, visits, feed_file, delivered_at FROM current_weeks
