-- GPA summary by budget level within each cohort.
SELECT Dataset_Type, Budget_Level, avg(Result) AS mean, min(Result) AS min, max(Result) AS max, count(Result) AS count
FROM {prepared} p WHERE Budget_Level IS NOT NULL GROUP BY ALL
