-- GPA summary by academic level within each cohort.
SELECT Dataset_Type, Academic_Level, avg(Result) AS mean, min(Result) AS min, max(Result) AS max, count(Result) AS count
FROM {prepared} p WHERE Academic_Level IS NOT NULL GROUP BY ALL
