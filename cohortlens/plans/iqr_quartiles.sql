-- Interpolated quartiles of three columns per cohort.
WITH l AS (
  SELECT Dataset_Type, 'Result' AS column_name, CAST(Result AS DOUBLE) AS v FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Days_Since_First_Intake', CAST(Days_Since_First_Intake AS DOUBLE) FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Budget_Academic_Score', CAST(Budget_Academic_Score AS DOUBLE) FROM {prepared} p
)
SELECT Dataset_Type, column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
FROM l GROUP BY Dataset_Type, column_name
