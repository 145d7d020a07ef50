-- KS distance of each cohort against all rows: max CDF gap over every value of the whole table.
WITH l AS (
  SELECT Dataset_Type, 'Result' AS column_name, CAST(Result AS DOUBLE) AS v FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Budget_Midpoint', CAST(Budget_Midpoint AS DOUBLE) FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Budget_Academic_Score', CAST(Budget_Academic_Score AS DOUBLE) FROM {prepared} p
  UNION ALL SELECT Dataset_Type, 'Days_Since_First_Intake', CAST(Days_Since_First_Intake AS DOUBLE) FROM {prepared} p
),
nn AS (SELECT * FROM l WHERE v IS NOT NULL),
vals AS (SELECT column_name, v, count(*) AS k FROM nn GROUP BY ALL),
cum AS (SELECT column_name, v, sum(k) OVER (PARTITION BY column_name ORDER BY v) AS cum_all,
               sum(k) OVER (PARTITION BY column_name) AS m FROM vals),
coh AS (SELECT DISTINCT Dataset_Type FROM {prepared} p),
grid AS (SELECT c.Dataset_Type, x.* FROM coh c CROSS JOIN cum x),
cc AS (SELECT Dataset_Type, column_name, v, count(*) AS k FROM nn GROUP BY ALL),
g2 AS (
  SELECT g.*, coalesce(sum(cc.k) OVER (PARTITION BY g.Dataset_Type, g.column_name ORDER BY g.v), 0) AS cum_c,
         coalesce(sum(cc.k) OVER (PARTITION BY g.Dataset_Type, g.column_name), 0) AS n
  FROM grid g LEFT JOIN cc USING (Dataset_Type, column_name, v)
)
SELECT Dataset_Type, column_name, CAST(max(n) AS BIGINT) AS n, CAST(max(m) AS BIGINT) AS m,
       CASE WHEN max(n) > 0 THEN max(abs(cum_c / n - cum_all / m)) END AS statistic
FROM g2 GROUP BY ALL
