-- The float category-day report: range-driven days, sample deviation, zeros materialized.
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
    ('445110', 8, 'supermarkets_except_convenience_stores')),
names AS (SELECT DISTINCT group_id, CASE WHEN group_id = 6 THEN 'snack_and_retail_bakeries' ELSE category END AS category FROM codes),
matching AS (
    SELECT p.place_id, p.record_no, c.group_id
    FROM places p JOIN codes c ON p.industry_code = c.industry_code),
lookup AS (SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id),
parsed AS (
    SELECT w.place_id, l.group_id,
        CASE WHEN regexp_full_match(substr(w.range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(w.range_start, 1, 10) AS DATE) END AS d,
        CASE WHEN regexp_full_match(w.visits_by_day,
             '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
             THEN try_cast(w.visits_by_day AS BIGINT[]) END AS v,
        CASE WHEN regexp_full_match(w.range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN try_cast(w.range_start AS TIMESTAMPTZ) END AS s,
        CASE WHEN regexp_full_match(w.range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN try_cast(w.range_end AS TIMESTAMPTZ) END AS e
    FROM weekly_patterns w JOIN lookup l ON w.place_id = l.place_id),
spans AS (
    SELECT *, CAST(floor((epoch(e) - epoch(s)) / 86400) + 1 AS BIGINT) AS k
    FROM parsed WHERE d IS NOT NULL AND v IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL),
obs AS (
SELECT place_id, group_id, CAST(d + CAST(i AS INTEGER) AS DATE) AS visit_date, v[i + 1] AS visits
FROM spans, range(0, greatest(least(len(v), k), 0)) t(i)
WHERE CAST(d + CAST(i AS INTEGER) AS DATE) >= DATE '2019-01-01'),
sizes AS (SELECT group_id, count(*) AS group_size FROM matching GROUP BY group_id),
gd AS (SELECT group_id, visit_date, count(*) AS n FROM obs GROUP BY 1, 2),
padded AS (
    SELECT group_id, visit_date, visits FROM obs
    UNION ALL
    SELECT gd.group_id, gd.visit_date, 0
    FROM gd JOIN sizes s ON gd.group_id = s.group_id, range(0, greatest(s.group_size - gd.n, 0)) t(i)),
stats AS (
    SELECT group_id, visit_date, median(visits)::DOUBLE AS median, stddev_samp(visits) AS sd
    FROM padded GROUP BY 1, 2)
SELECT n.category, CAST(year(s.visit_date) AS INTEGER) AS year,
    make_date(2020, month(s.visit_date), day(s.visit_date)) AS date,
    s.median, CASE WHEN s.sd IS NOT NULL THEN greatest(s.median - s.sd, 0) END AS low,
    s.median + s.sd AS high
FROM stats s JOIN names n ON s.group_id = n.group_id
