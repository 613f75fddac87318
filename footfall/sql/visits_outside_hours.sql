-- Every hourly value against every minute range of the week that its place lists as open.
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
    SELECT place_id, try_cast(range_start[1:10] AS DATE) AS d,
        CASE WHEN regexp_full_match(visits_by_each_hour,
            '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
            THEN try_cast(visits_by_each_hour AS BIGINT[]) END AS hourly
    FROM weekly_patterns JOIN lookup USING (place_id)
    WHERE regexp_full_match(range_start[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')), hours AS (
    SELECT place_id, d, unnest(range(168)) AS i, unnest(hourly) AS visits
    FROM parsed WHERE d IS NOT NULL AND len(hourly) = 168), days AS (
    SELECT place_id, d + CAST(i // 24 AS INTEGER) AS day, i % 24 AS hour, visits FROM hours), at_hour AS (
    SELECT place_id, (isodow(day) - 1) * 24 + hour AS slot, visits FROM days WHERE day >= DATE '2019-01-01'), listed AS (
    SELECT place_id, arg_max(open_hours, record_no) AS open_hours FROM places WHERE record_no IS NOT NULL
    GROUP BY place_id HAVING arg_max(open_hours IS NOT NULL, record_no)), per_day AS (
    SELECT place_id, unnest(range(7)) AS d, unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS name, open_hours FROM listed), ranges AS (
    SELECT place_id, d, unnest(CAST(json_extract(open_hours, '$.' || name) AS VARCHAR[][])) AS r FROM per_day), minutes AS (
    SELECT place_id, d * 1440 AS base,
        CAST(split_part(r[1], ':', 1) AS INTEGER) * 60 + CAST(split_part(r[1], ':', 2) AS INTEGER) AS o,
        CAST(split_part(r[2], ':', 1) AS INTEGER) * 60 + CAST(split_part(r[2], ':', 2) AS INTEGER) AS c FROM ranges), spans AS (
    SELECT place_id, base + o AS s, base + c + CASE WHEN c <= o THEN 1440 ELSE 0 END AS e FROM minutes), sums AS (
    SELECT place_id, slot, sum(visits) AS visits FROM at_hour GROUP BY ALL), marked AS (
    SELECT place_id, visits, EXISTS (FROM spans s WHERE s.place_id = sums.place_id
        AND ((s.s < (slot + 1) * 60 AND s.e > slot * 60) OR (s.s < (slot + 169) * 60 AND s.e > (slot + 168) * 60))) AS open
    FROM sums SEMI JOIN listed USING (place_id))
SELECT place_id, CAST(sum(visits) AS BIGINT) AS visits,
    CAST(coalesce(sum(visits) FILTER (NOT open), 0) AS BIGINT) AS outside,
    coalesce(sum(visits) FILTER (NOT open), 0) / nullif(sum(visits), 0) AS share
FROM marked GROUP BY place_id
