-- Each category's output lines, header at position 0.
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
    SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id), sizes AS (SELECT group_id, count(*) AS group_size FROM matching GROUP BY group_id), parsed AS (
    SELECT w.place_id, l.group_id,
        CASE WHEN regexp_full_match(substr(w.range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(w.range_start, 1, 10) AS DATE) END AS d,
        CASE WHEN regexp_full_match(w.visits_by_day,
             '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
             THEN try_cast(w.visits_by_day AS BIGINT[]) END AS v
    FROM weekly_patterns w JOIN lookup l ON w.place_id = l.place_id),
obs_all AS (
    SELECT place_id, group_id, CAST(d + CAST(i AS INTEGER) AS DATE) AS visit_date, v[i + 1] AS visits
    FROM parsed, range(0, least(len(v), 7)) t(i)
    WHERE d IS NOT NULL AND v IS NOT NULL AND list_position(v, NULL) IS NULL), obs AS (SELECT * FROM obs_all WHERE visit_date >= DATE '2019-01-01'), gd AS (SELECT group_id, visit_date, count(*) AS n FROM obs GROUP BY 1, 2),
padded AS (
    SELECT group_id, visit_date, visits FROM obs
    UNION ALL
    SELECT gd.group_id, gd.visit_date, 0
    FROM gd JOIN sizes s ON gd.group_id = s.group_id, range(0, greatest(s.group_size - gd.n, 0)) t(i)), stats AS (
    SELECT group_id, visit_date, count(*) AS n_values,
        median(visits)::DOUBLE AS median, stddev_pop(visits) AS sd_pop, stddev_samp(visits) AS sd_samp
    FROM padded GROUP BY 1, 2), names AS (SELECT DISTINCT group_id, category FROM codes), report AS (
    SELECT n.category, s.group_id, CAST(year(s.visit_date) AS INTEGER) AS year,
        make_date(2020, month(s.visit_date), day(s.visit_date)) AS date,
        CAST(trunc(s.median) AS BIGINT) AS median,
        CAST(trunc(greatest(s.median - s.sd_pop, 0)) AS BIGINT) AS low,
        CAST(trunc(s.median + s.sd_pop) AS BIGINT) AS high
    FROM stats s JOIN names n ON s.group_id = n.group_id)
SELECT category, 0 AS position, 'year,date,median,low,high' AS line FROM names
UNION ALL
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY year, date) AS INTEGER),
    concat_ws(',', year, strftime(date, '%Y-%m-%d'), median, low, high)
FROM report
