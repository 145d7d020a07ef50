-- Rows per cohort and overall; 21 columns.
SELECT Dataset_Type, count(*) AS rows, CAST(21 AS INTEGER) AS columns FROM {prepared} p GROUP BY Dataset_Type
UNION ALL SELECT 'All', count(*), CAST(21 AS INTEGER) FROM {prepared} p
