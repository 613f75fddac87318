-- Weekly place ids that no registry line lists.
SELECT place_id, count(*) AS rows, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM weekly_patterns WHERE place_id NOT IN (SELECT place_id FROM places) GROUP BY place_id
