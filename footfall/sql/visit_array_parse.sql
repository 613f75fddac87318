-- Each distinct visit list text parsed, or NULL when not a pure integer list.
WITH t AS (SELECT DISTINCT visits_by_day FROM weekly_patterns WHERE visits_by_day IS NOT NULL),
p AS (SELECT visits_by_day,
    CASE WHEN regexp_full_match(visits_by_day,
        '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
    THEN try_cast(visits_by_day AS BIGINT[]) END AS visits FROM t)
SELECT visits_by_day, visits, CAST(len(visits) AS INTEGER) AS n FROM p
