-- Visits by category, year, weekday and hour, with their share of the category's year.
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
    SELECT group_id, try_cast(range_start[1:10] AS DATE) AS d,
        CASE WHEN regexp_full_match(visits_by_each_hour,
            '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
            THEN try_cast(visits_by_each_hour AS BIGINT[]) END AS hourly
    FROM weekly_patterns JOIN lookup USING (place_id)
    WHERE regexp_full_match(range_start[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')), hours AS (
    SELECT group_id, d, unnest(range(168)) AS i, unnest(hourly) AS visits
    FROM parsed WHERE d IS NOT NULL AND len(hourly) = 168), days AS (
    SELECT group_id, d + CAST(i // 24 AS INTEGER) AS day, i % 24 AS hour, visits FROM hours), sums AS (
    SELECT group_id, year(day) AS year, isodow(day) AS weekday, hour, sum(visits) AS visits
    FROM days WHERE day >= DATE '2019-01-01' GROUP BY ALL), names AS (SELECT DISTINCT group_id, category FROM codes)
SELECT category, year, weekday, hour, CAST(visits AS BIGINT) AS visits,
    visits / nullif(sum(visits) OVER (PARTITION BY group_id, year), 0) AS share
FROM sums JOIN names USING (group_id)
