-- Exact Low/Medium/High ordinals.
SELECT file_id, sheet_row,
  CAST(CASE Budget_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER) AS Budget_Level,
  CAST(CASE Academic_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER) AS Academic_Level
FROM intake_rows
