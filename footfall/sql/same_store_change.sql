-- Weekly visits of the same stores against the week 364 days earlier.
WITH codes(industry_code, group_id, category) AS (VALUES
    ('452210', 0, 'big_box_grocers'), ('452311', 0, 'big_box_grocers'),
    ('445120', 1, 'convenience_stores'),
    ('722410', 2, 'drinking_places'),
    ('722511', 3, 'full_service_restaurants'),
    ('722513', 4, 'limited_service_restaurants'),
    ('446110', 5, 'pharmacies_and_drug_stores'), ('446191', 5, 'pharmacies_and_drug_stores'),
    ('311811', 6, 'snack_and_bakeries'), ('722515', 6, 'snack_and_bakeries'),
    ('445210', 7, 'specialty_food_stores'), ('445220', 7, 'specialty_food_stores'),
    ('445230', 7, 'specialty_food_stores'), ('445291', 7, 'specialty_food_stores'),
    ('445292', 7, 'specialty_food_stores'), ('445299', 7, 'specialty_food_stores'),
    ('445110', 8, 'supermarkets_except_convenience_stores')), matching AS (
    SELECT p.place_id, p.record_no, c.group_id
    FROM places p JOIN codes c ON p.industry_code = c.industry_code), lookup AS (
    SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id), parsed AS (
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
        ORDER BY delivered_at DESC, feed_file DESC, visits_by_day DESC) = 1), counts AS (
    SELECT group_id, place_id, week_start, avg(list_sum(visits[1:7])::DOUBLE) AS visits
    FROM current_weeks JOIN lookup USING (place_id) WHERE len(visits) >= 7 GROUP BY ALL), pairs AS (
    SELECT n.group_id, n.week_start, n.visits AS now, b.visits AS before
    FROM counts n JOIN counts b ON n.place_id = b.place_id AND n.week_start = b.week_start + 364
    WHERE b.visits > 0), names AS (SELECT DISTINCT group_id, category FROM codes)
SELECT category, week_start, count(*) AS stores, median(now / before) AS median_ratio,
    sum(now) / sum(before) AS total_ratio
FROM pairs JOIN names USING (group_id) GROUP BY category, week_start
