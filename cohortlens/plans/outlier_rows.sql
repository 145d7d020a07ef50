-- Rows whose profiled value lies strictly outside the cohort's fences.
WITH l AS (
  SELECT Name, Dataset_Type, 'Result' AS column_name, CAST(Result AS DOUBLE) AS value FROM {prepared} p
  UNION ALL SELECT Name, Dataset_Type, 'Days_Since_First_Intake', CAST(Days_Since_First_Intake AS DOUBLE) FROM {prepared} p
  UNION ALL SELECT Name, Dataset_Type, 'Budget_Academic_Score', CAST(Budget_Academic_Score AS DOUBLE) FROM {prepared} p
),
q AS (SELECT Dataset_Type, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL),
f AS (SELECT Dataset_Type, column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT l.Name, l.Dataset_Type, l.column_name, l.value, f.lower, f.upper
FROM l JOIN f USING (Dataset_Type, column_name) WHERE l.value < f.lower OR l.value > f.upper
