-- Per category and report day: stores, observations, silent stores and their share of the padded values.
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
matching AS (
    SELECT p.place_id, p.record_no, c.group_id
    FROM places p JOIN codes c ON p.industry_code = c.industry_code),
lookup AS (
    SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id),
sizes AS (SELECT group_id, count(*) AS group_size FROM matching GROUP BY group_id),
parsed AS (
    SELECT w.place_id, l.group_id,
        CASE WHEN regexp_full_match(substr(w.range_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(w.range_start, 1, 10) AS DATE) END AS d,
        CASE WHEN regexp_full_match(w.visits_by_day,
             '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
             THEN try_cast(w.visits_by_day AS BIGINT[]) END AS v
    FROM weekly_patterns w JOIN lookup l ON w.place_id = l.place_id),
obs AS (
    SELECT group_id, CAST(d + CAST(i AS INTEGER) AS DATE) AS visit_date
    FROM parsed, range(0, least(len(v), 7)) t(i)
    WHERE d IS NOT NULL AND v IS NOT NULL AND CAST(d + CAST(i AS INTEGER) AS DATE) >= DATE '2019-01-01'),
gd AS (SELECT group_id, visit_date, count(*) AS n FROM obs GROUP BY 1, 2),
names AS (SELECT DISTINCT group_id, category FROM codes)
SELECT nm.category, CAST(year(gd.visit_date) AS INTEGER) AS year,
    make_date(2020, month(gd.visit_date), day(gd.visit_date)) AS date,
    s.group_size AS stores, gd.n AS observations,
    greatest(s.group_size - gd.n, 0) AS silent,
    greatest(s.group_size - gd.n, 0) / greatest(s.group_size, gd.n) AS silent_share
FROM gd JOIN sizes s USING (group_id) JOIN names nm USING (group_id)
