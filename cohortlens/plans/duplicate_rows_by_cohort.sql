-- Rows minus distinct rows over the 20 columns other than Name, per cohort.
SELECT Dataset_Type, CAST(count(*) - count(DISTINCT (Country, Course, Institution, Result, Budget, Budget_Level,
  Academic_Level, Political_Phase, Researched, Continuation, Intake_Month, Intake_Year, Intake_Season,
  Days_Since_First_Intake, Budget_Midpoint, Phase_Number, Result_Band, Budget_Academic_Score, GPA_Academic_Match)) AS BIGINT) AS duplicate_rows
FROM {prepared} p GROUP BY Dataset_Type
