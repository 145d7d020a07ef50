-- Political phase numbers, exact text match.
SELECT file_id, sheet_row, Political_Phase,
  CAST(CASE Political_Phase WHEN 'Transitional' THEN 0 WHEN 'Transitional phase 1st 5 months' THEN 1
       WHEN 'Transitional phase Last 5 months' THEN 2 WHEN 'Newly Elected' THEN 3 WHEN 'Unstable' THEN 4 END AS INTEGER) AS Phase_Number
FROM intake_rows
