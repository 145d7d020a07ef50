-- Frequency of each cohort and label value, ranked by count then value.
WITH c AS (
  SELECT 'Dataset_Type' AS column_name, Dataset_Type AS value, count(*) AS count FROM {prepared} p WHERE Dataset_Type IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'Continuation', CAST(Continuation AS VARCHAR), count(*) FROM {prepared} p WHERE Continuation IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS position FROM c
