-- Successive reported weeks of a place that are more than seven days apart.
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
        ORDER BY delivered_at DESC, feed_file DESC, visits_by_day DESC) = 1), weeks AS (
    SELECT place_id, week_start, coalesce(sum(list_sum(visits)), 0) AS visits FROM current_weeks GROUP BY place_id, week_start), pairs AS (
    SELECT a.place_id, a.week_start AS s, min(b.week_start) AS e FROM weeks a JOIN weeks b
        ON a.place_id = b.place_id AND b.week_start > a.week_start GROUP BY a.place_id, a.week_start)
SELECT p.place_id, p.s + 7 AS gap_start, p.e - 1 AS gap_end, p.e - p.s - 7 AS days, a.visits AS visits_before, b.visits AS visits_after
FROM pairs p JOIN weeks a ON a.place_id = p.place_id AND a.week_start = p.s JOIN weeks b ON b.place_id = p.place_id AND b.week_start = p.e
WHERE p.e - p.s > 7
