-- Per delivery file: rows, invalid rows, rows of unknown places, rows of grouped places.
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
valid AS (
    SELECT w.*,
        regexp_full_match(coalesce(visits_by_day, ''),
            '[ \t\n\r]*\[[ \t\n\r]*(-?(0|[1-9][0-9]*)([ \t\n\r]*,[ \t\n\r]*-?(0|[1-9][0-9]*))*)?[ \t\n\r]*\][ \t\n\r]*')
        AND try_cast(visits_by_day AS BIGINT[]) IS NOT NULL
        AND regexp_full_match(coalesce(range_start, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
        AND try_cast(range_start AS TIMESTAMPTZ) IS NOT NULL
        AND regexp_full_match(coalesce(range_end, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
        AND try_cast(range_end AS TIMESTAMPTZ) IS NOT NULL AS ok
    FROM weekly_patterns w)
SELECT feed_file, count(*) AS rows,
    count(*) FILTER (WHERE NOT ok) AS invalid,
    count(*) FILTER (WHERE place_id NOT IN (SELECT place_id FROM places)) AS unknown_place,
    count(*) FILTER (WHERE place_id IN (SELECT place_id FROM matching)) AS grouped,
    min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM valid GROUP BY feed_file
