-- Name, the 17 model features in table order, and the label.
SELECT Name, Country, Course, Institution, Result, Budget_Level, Academic_Level, Political_Phase, Researched,
       Intake_Month, Intake_Year, Intake_Season, Days_Since_First_Intake, Budget_Midpoint, Phase_Number, Result_Band,
       Budget_Academic_Score, GPA_Academic_Match, Continuation
FROM {prepared} p
