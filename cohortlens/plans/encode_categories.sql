-- The four coded columns replaced by their codes.
SELECT p.file_id, p.sheet_row, p.Country, p.Course, p.Political_Phase, p.Institution FROM {prepared} p
