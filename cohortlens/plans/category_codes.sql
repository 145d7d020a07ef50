-- Label-code dictionaries: distinct raw texts (null as 'nan') numbered in code-point order.
WITH t AS (SELECT r.* FROM intake_rows r WHERE file_id IN (SELECT file_id FROM intake_files)),
v AS (
  SELECT DISTINCT 'Country' AS column_name, coalesce(Country, 'nan') AS value FROM t
  UNION SELECT DISTINCT 'Course', coalesce(Course, 'nan') FROM t
  UNION SELECT DISTINCT 'Political_Phase', coalesce(Political_Phase, 'nan') FROM t
  UNION SELECT DISTINCT 'Institution', coalesce(Institution, 'nan') FROM t
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v
