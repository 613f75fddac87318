-- Follow parent links one by one, remembering the way, until they end or close a circle.
WITH RECURSIVE parsed AS (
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
        ORDER BY delivered_at DESC, feed_file DESC, visits_by_day DESC) = 1), listed AS (
    SELECT place_id, arg_max(coalesce(parent_place_id, ''), record_no) AS parent FROM places GROUP BY place_id), walk AS (
    SELECT place_id, place_id AS at_place, [place_id] AS way, false AS circle FROM listed
    UNION ALL
    SELECT w.place_id, l.parent, list_append(w.way, l.parent), list_contains(w.way, l.parent)
    FROM walk w JOIN listed l ON l.place_id = w.at_place WHERE l.parent <> '' AND NOT w.circle), ends AS (
    SELECT place_id, arg_max(way, len(way)) AS way, bool_or(circle) AS circle FROM walk GROUP BY place_id), roots AS (
    SELECT place_id, way, CASE WHEN circle THEN list_min(way[list_position(way, way[-1]):]) ELSE way[-1] END AS root FROM ends), weeks AS (
    SELECT place_id, sum(list_sum(visits)) AS visits FROM current_weeks GROUP BY place_id)
SELECT root AS root_place_id, count(*) AS places, max(list_position(way, root) - 1) AS levels, coalesce(sum(visits), 0) AS visits
FROM roots LEFT JOIN weeks USING (place_id) GROUP BY root HAVING bool_or(place_id <> root)
