-- True year and 2020 image of each observation day.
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
    WHERE d IS NOT NULL AND v IS NOT NULL AND list_position(v, NULL) IS NULL), obs AS (SELECT * FROM obs_all WHERE visit_date >= DATE '2019-01-01')
SELECT DISTINCT visit_date, CAST(year(visit_date) AS INTEGER) AS year,
    make_date(2020, month(visit_date), day(visit_date)) AS aligned
FROM obs
