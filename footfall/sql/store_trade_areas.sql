-- Blocks one by one from the largest on, until half of a store's visitors are reached.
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
    SELECT place_id, arg_max(group_id, record_no) AS group_id FROM matching GROUP BY place_id), entries AS (
    SELECT place_id, unnest(regexp_extract_all(visitor_home_blocks, '"([^"]*)" *: *([0-9]+)', 1)) AS block,
        unnest(regexp_extract_all(visitor_home_blocks, '"([^"]*)" *: *([0-9]+)', 2)) AS n
    FROM weekly_patterns JOIN lookup USING (place_id)
    WHERE json_valid(visitor_home_blocks)
        AND regexp_full_match(visitor_home_blocks, '\s*\{\s*("[^"]*"\s*:\s*[0-9]+\s*,?\s*)*\}\s*')), blocks AS (
    SELECT place_id, block, sum(CAST(n AS BIGINT)) AS n FROM entries GROUP BY ALL HAVING sum(CAST(n AS BIGINT)) > 0), ranked AS (
    SELECT place_id, n, sum(n) OVER (PARTITION BY place_id) AS visitors,
        sum(n) OVER (PARTITION BY place_id ORDER BY n DESC, block ROWS UNBOUNDED PRECEDING) AS reached FROM blocks)
SELECT place_id, count(*) AS blocks, CAST(any_value(visitors) AS BIGINT) AS visitors,
    count(*) FILTER (2 * (reached - n) < visitors) AS core_blocks
FROM ranked GROUP BY place_id
