-- Seven days from each distinct valid local start date.
WITH s AS (SELECT DISTINCT range_start,
    CASE WHEN regexp_full_match(substr(range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(substr(range_start, 1, 10) AS DATE) END AS d
    FROM weekly_patterns)
SELECT range_start, [CAST(d + CAST(i AS INTEGER) AS DATE) FOR i IN range(7)] AS dates FROM s WHERE d IS NOT NULL
