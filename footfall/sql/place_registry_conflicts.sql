-- Place ids on several registry lines and whether the code changed.
SELECT place_id, count(*) AS lines, count(DISTINCT industry_code) AS codes,
    arg_min(industry_code, record_no) AS first_code, arg_max(industry_code, record_no) AS last_code,
    arg_min(industry_code, record_no) IS DISTINCT FROM arg_max(industry_code, record_no) AS changed
FROM places GROUP BY place_id HAVING count(*) >= 2
