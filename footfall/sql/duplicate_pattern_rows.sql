-- Groups of weekly rows equal in all columns (GROUP BY treats NULLs as equal).
SELECT place_id, panel, range_start, feed_file, delivered_at, count(*) AS copies
FROM weekly_patterns
GROUP BY place_id, parent_place_id, location_name, street_address, city, region, postal_code,
    iso_country_code, brand_ids, brands, poi_block_group, panel, range_start, range_end,
    raw_visit_counts, raw_visitor_counts, visits_by_day, visits_by_each_hour, median_dwell,
    visitor_home_blocks, dwell_buckets, feed_file, delivered_at
HAVING count(*) >= 2
