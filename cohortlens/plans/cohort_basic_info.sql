-- Records, features, missing cells and duplicates (0: pseudonyms are unique) per cohort.
SELECT Dataset_Type, count(*) AS total_records, CAST(21 AS INTEGER) AS total_features, CAST(sum(
  (Name IS NULL)::INT + (Country IS NULL)::INT + (Course IS NULL)::INT + (Institution IS NULL)::INT + (Result IS NULL)::INT +
  (Budget IS NULL)::INT + (Budget_Level IS NULL)::INT + (Academic_Level IS NULL)::INT + (Political_Phase IS NULL)::INT +
  (Researched IS NULL)::INT + (Continuation IS NULL)::INT + (Dataset_Type IS NULL)::INT + (Intake_Month IS NULL)::INT +
  (Intake_Year IS NULL)::INT + (Intake_Season IS NULL)::INT + (Days_Since_First_Intake IS NULL)::INT +
  (Budget_Midpoint IS NULL)::INT + (Phase_Number IS NULL)::INT + (Result_Band IS NULL)::INT +
  (Budget_Academic_Score IS NULL)::INT + (GPA_Academic_Match IS NULL)::INT) AS BIGINT) AS missing_values,
  CAST(count(*) - count(DISTINCT Name) AS BIGINT) AS duplicate_rows
FROM {prepared} p GROUP BY Dataset_Type
