-- Local date in the first ten characters of each distinct start.
SELECT DISTINCT range_start,
    CASE WHEN regexp_full_match(substr(range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(substr(range_start, 1, 10) AS DATE) END AS local_date
FROM weekly_patterns WHERE range_start IS NOT NULL
