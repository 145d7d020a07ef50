-- Paths delivered more than once, with file ids in arrival order.
SELECT path, count(*) AS deliveries, list(file_id ORDER BY delivered_at, file_id) AS file_ids,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM intake_files GROUP BY path HAVING count(*) >= 2
