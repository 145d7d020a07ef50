-- Null count of each cleaned column.
UNPIVOT (
  SELECT count(*) - count(Name) AS Name, count(*) - count(Country) AS Country, count(*) - count(Course) AS Course,
    count(*) - count(Institution) AS Institution, count(*) - count(Result) AS Result, count(*) - count(Budget) AS Budget,
    count(*) - count(Budget_Level) AS Budget_Level, count(*) - count(Academic_Level) AS Academic_Level,
    count(*) - count(Political_Phase) AS Political_Phase, count(*) - count(Researched) AS Researched,
    count(*) - count(Continuation) AS Continuation, count(*) - count(Dataset_Type) AS Dataset_Type,
    count(*) - count(Intake_Month) AS Intake_Month, count(*) - count(Intake_Year) AS Intake_Year,
    count(*) - count(Intake_Season) AS Intake_Season, count(*) - count(Days_Since_First_Intake) AS Days_Since_First_Intake,
    count(*) - count(Budget_Midpoint) AS Budget_Midpoint, count(*) - count(Phase_Number) AS Phase_Number,
    count(*) - count(Result_Band) AS Result_Band, count(*) - count(Budget_Academic_Score) AS Budget_Academic_Score,
    count(*) - count(GPA_Academic_Match) AS GPA_Academic_Match
  FROM {prepared} p
) ON COLUMNS(*) INTO NAME column_name VALUE nulls
