-- Place-panel-weeks delivered in two or more files, and whether their counts differ.
WITH r AS (
    SELECT place_id, panel, try_cast(substr(range_start, 1, 10) AS DATE) AS week_start,
        feed_file, delivered_at, coalesce('v:' || visits_by_day, 'null') AS counts
    FROM weekly_patterns
    WHERE regexp_full_match(substr(range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT place_id, panel, week_start, count(DISTINCT feed_file) AS deliveries, count(*) AS rows,
    min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
    count(DISTINCT counts) > 1 AS counts_differ
FROM r WHERE week_start IS NOT NULL
GROUP BY place_id, panel, week_start HAVING count(DISTINCT feed_file) >= 2
