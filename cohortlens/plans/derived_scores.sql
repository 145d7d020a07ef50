-- Budget-plus-academic score and GPA-band match flag.
WITH c AS (
  SELECT file_id, sheet_row,
    CASE Budget_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS bl,
    CASE Academic_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS al,
    CASE WHEN isnan(Result) THEN NULL WHEN Result >= 0 AND Result <= 2.99 THEN 0
         WHEN Result > 2.99 AND Result <= 3.39 THEN 1 WHEN Result > 3.39 AND Result <= 4.0 THEN 2 END AS band
  FROM intake_rows
)
SELECT file_id, sheet_row, CAST(bl + al AS INTEGER) AS Budget_Academic_Score,
       CAST(CASE WHEN band = al THEN 1 ELSE 0 END AS INTEGER) AS GPA_Academic_Match
FROM c
