-- Day-first (or ISO) typed dates parsed to timestamps; impossible dates and other text give null.
SELECT file_id, sheet_row, Date_Intake, ts AS intake_ts
FROM (SELECT * FROM {prepared_dates})
