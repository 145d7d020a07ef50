-- Cohort label and stacking order of each sheet row's workbook (rows of unknown workbooks dropped).
SELECT r.file_id, r.sheet_row, f.cohort AS Dataset_Type, c.source_order
FROM intake_rows r JOIN intake_files f USING (file_id) LEFT JOIN cohorts c ON c.cohort = f.cohort
