-- Sequential pseudonyms in cohort, delivery, workbook and sheet order.
SELECT p.Name, p.file_id, p.sheet_row, p.Dataset_Type FROM {prepared} p
