-- Exact Yes/No flags.
SELECT file_id, sheet_row,
  CAST(CASE Researched WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS Researched,
  CAST(CASE Continuation WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS Continuation
FROM intake_rows
