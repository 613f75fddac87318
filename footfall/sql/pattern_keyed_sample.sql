-- Rows whose md5 hash prefix of the identity falls under 1%.
SELECT place_id, range_start, feed_file, visits_by_day FROM weekly_patterns
WHERE ('0x' || substr(md5('42:' || place_id || '|' || coalesce(range_start, '') || '|' || feed_file), 1, 8))::UBIGINT < 42949673
