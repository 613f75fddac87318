-- The 30 smallest box ids of each chosen label.
SELECT label, box_id, image_id FROM (
    SELECT label, box_id, image_id, row_number() OVER (PARTITION BY label ORDER BY box_id) AS r
    FROM image_boxes WHERE label IN ('Storefront', 'Bench', 'Bicycle', 'Mailbox', 'Food truck'))
WHERE r <= 30
