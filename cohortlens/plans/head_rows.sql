-- The first five cleaned rows in input order.
SELECT Name, Country, Course, Institution, Result, Budget, Budget_Level, Academic_Level, Political_Phase, Researched,
       Continuation, Dataset_Type, Intake_Month, Intake_Year, Intake_Season, Days_Since_First_Intake, Budget_Midpoint,
       Phase_Number, Result_Band, Budget_Academic_Score, GPA_Academic_Match
FROM {prepared} p ORDER BY CAST(substr(Name, 5) AS BIGINT) LIMIT 5
