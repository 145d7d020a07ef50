-- Cohort means of GPA, budget midpoint and budget-academic score.
SELECT Dataset_Type, avg(Result) AS mean_result, avg(Budget_Midpoint) AS mean_budget_midpoint,
       avg(Budget_Academic_Score) AS mean_budget_academic_score
FROM {prepared} p GROUP BY ALL
