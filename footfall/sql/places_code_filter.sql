-- Registry lines whose industry code is one of the 17 codes, exact text.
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
    ('445110', 8, 'supermarkets_except_convenience_stores'))
SELECT p.place_id, p.industry_code, p.record_no
FROM places p WHERE p.industry_code IN (SELECT industry_code FROM codes)
