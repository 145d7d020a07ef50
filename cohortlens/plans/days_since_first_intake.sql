-- Whole days from the first intake date of all rows of known workbooks.
WITH d AS (SELECT * FROM {prepared_dates} WHERE file_id IN (SELECT file_id FROM intake_files))
SELECT file_id, sheet_row, CAST(floor((epoch(ts) - epoch((SELECT min(ts) FROM d))) / 86400) AS INTEGER) AS Days_Since_First_Intake
FROM d
