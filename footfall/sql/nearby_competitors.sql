-- Every pair of stores of a group, by great-circle distance.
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
    SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id), stands AS (
    SELECT place_id, arg_max({'lat': latitude, 'lon': longitude}, record_no) AS pos FROM places GROUP BY place_id), stores AS (
    SELECT place_id, group_id, radians(pos.lat) AS lat, radians(pos.lon) AS lon FROM lookup JOIN stands USING (place_id)
    WHERE pos.lat BETWEEN -90 AND 90 AND pos.lon BETWEEN -180 AND 180), pairs AS (
    SELECT a.place_id, a.group_id, CASE WHEN b.place_id IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) END AS apart
    FROM stores a LEFT JOIN stores b ON a.group_id = b.group_id AND a.place_id <> b.place_id)
SELECT place_id, group_id, count(*) FILTER (apart <= 1000) AS competitors, min(apart) AS nearest_m
FROM pairs GROUP BY place_id, group_id
