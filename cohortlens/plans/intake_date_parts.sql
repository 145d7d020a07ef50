-- Month, year and quarter of the parsed intake date.
SELECT file_id, sheet_row, CAST(month(ts) AS INTEGER) AS Intake_Month, CAST(year(ts) AS INTEGER) AS Intake_Year,
       CAST(quarter(ts) AS INTEGER) AS Intake_Season
FROM (SELECT * FROM {prepared_dates})
