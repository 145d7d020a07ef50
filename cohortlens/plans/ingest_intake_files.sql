-- Ingested sheet rows: values unchanged except NaN Result as null, tagged with cohort and order.
SELECT c.source_order, f.cohort, r.file_id, r.sheet_row, r.Name, r.Date_Intake, r.Country, r.Course,
       r.Institution, CASE WHEN isnan(r.Result) THEN NULL ELSE r.Result END AS Result, r.Budget,
       r.Budget_Level, r.Academic_Level, r.Political_Phase, r.Researched, r.Continuation
FROM intake_rows r JOIN intake_files f USING (file_id) LEFT JOIN cohorts c ON c.cohort = f.cohort
