-- Budget band midpoints, exact text match.
SELECT file_id, sheet_row, Budget,
  CAST(CASE Budget WHEN 'Below 10k' THEN 8000 WHEN '10-15K' THEN 12500 WHEN '16-20K' THEN 18000 END AS INTEGER) AS Budget_Midpoint
FROM intake_rows
