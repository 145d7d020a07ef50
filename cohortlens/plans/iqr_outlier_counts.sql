-- IQR fences and counts of values strictly outside them, per cohort and column.
WITH l AS (
  SELECT Dataset_Type, 'Result' AS column_name, CAST(Result AS DOUBLE) AS v FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Days_Since_First_Intake', CAST(Days_Since_First_Intake AS DOUBLE) FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Budget_Academic_Score', CAST(Budget_Academic_Score AS DOUBLE) FROM {prepared} p
),
q AS (
  SELECT Dataset_Type, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL
),
f AS (SELECT Dataset_Type, column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.Dataset_Type, f.column_name, f.lower, f.upper, CAST(count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) AS BIGINT) AS outliers
FROM f JOIN l USING (Dataset_Type, column_name) GROUP BY ALL
