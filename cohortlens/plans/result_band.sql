-- Right-closed GPA bands; NaN, null and out-of-range values give null.
SELECT file_id, sheet_row, CASE WHEN isnan(Result) THEN NULL ELSE Result END AS Result,
  CAST(CASE WHEN isnan(Result) THEN NULL WHEN Result >= 0 AND Result <= 2.99 THEN 0
       WHEN Result > 2.99 AND Result <= 3.39 THEN 1 WHEN Result > 3.39 AND Result <= 4.0 THEN 2 END AS INTEGER) AS Result_Band
FROM intake_rows
