-- The cleaned 21-column table plus lineage, in DuckDB SQL, over views
-- intake_rows, intake_files and cohorts. Used as an independent check of the
-- Spark preparation job; other checks wrap it as a CTE named "prepared".
WITH tagged AS (
  SELECT r.*, f.cohort, f.delivered_at, c.source_order,
         trim(r.Date_Intake, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS d
  FROM intake_rows r
  JOIN intake_files f USING (file_id)
  LEFT JOIN cohorts c ON c.cohort = f.cohort
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_matches(d, '^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):([0-5]\d)(?::([0-5]\d))?)?$') THEN
        try(make_timestamp(
          CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS BIGINT),
          CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS BIGINT),
          CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS BIGINT),
          coalesce(TRY_CAST(regexp_extract(d, ' (\d{1,2}):(\d{2})', 1) AS BIGINT), 0),
          coalesce(TRY_CAST(regexp_extract(d, ' (\d{1,2}):(\d{2})', 2) AS BIGINT), 0),
          coalesce(TRY_CAST(regexp_extract(d, ' \d{1,2}:\d{2}:(\d{2})$', 1) AS DOUBLE), 0)))
      WHEN regexp_matches(d, '^(\d{4})-(\d{2})-(\d{2})$') THEN
        try(make_timestamp(
          CAST(substr(d, 1, 4) AS BIGINT), CAST(substr(d, 6, 2) AS BIGINT), CAST(substr(d, 9, 2) AS BIGINT),
          0, 0, 0))
    END AS ts,
    CASE WHEN isnan(Result) THEN NULL ELSE Result END AS res,
    CASE Budget_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS bl,
    CASE Academic_Level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS al
  FROM tagged
),
banded AS (
  SELECT *,
    CASE WHEN res >= 0 AND res <= 2.99 THEN 0
         WHEN res > 2.99 AND res <= 3.39 THEN 1
         WHEN res > 3.39 AND res <= 4.0 THEN 2 END AS band,
    row_number() OVER (ORDER BY source_order, delivered_at, file_id, sheet_row) AS rn
  FROM parsed
),
dict AS (
  SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY v) - 1 AS INTEGER) AS code
  FROM (
    SELECT DISTINCT 'Country' AS col, coalesce(Country, 'nan') AS v FROM tagged
    UNION SELECT DISTINCT 'Course', coalesce(Course, 'nan') FROM tagged
    UNION SELECT DISTINCT 'Political_Phase', coalesce(Political_Phase, 'nan') FROM tagged
    UNION SELECT DISTINCT 'Institution', coalesce(Institution, 'nan') FROM tagged
  )
),
first_intake AS (SELECT min(ts) AS t0 FROM parsed)
SELECT
  CASE WHEN rn < 10000 THEN 'STU_' || lpad(CAST(rn AS VARCHAR), 4, '0') ELSE 'STU_' || CAST(rn AS VARCHAR) END AS Name,
  dc.code AS Country,
  dk.code AS Course,
  di.code AS Institution,
  b.res AS Result,
  b.Budget,
  CAST(b.bl AS INTEGER) AS Budget_Level,
  CAST(b.al AS INTEGER) AS Academic_Level,
  dp.code AS Political_Phase,
  CAST(CASE b.Researched WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS Researched,
  CAST(CASE b.Continuation WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS Continuation,
  b.cohort AS Dataset_Type,
  CAST(month(b.ts) AS INTEGER) AS Intake_Month,
  CAST(year(b.ts) AS INTEGER) AS Intake_Year,
  CAST(quarter(b.ts) AS INTEGER) AS Intake_Season,
  CAST(floor((epoch(b.ts) - epoch(fi.t0)) / 86400) AS INTEGER) AS Days_Since_First_Intake,
  CAST(CASE b.Budget WHEN 'Below 10k' THEN 8000 WHEN '10-15K' THEN 12500 WHEN '16-20K' THEN 18000 END AS INTEGER) AS Budget_Midpoint,
  CAST(CASE b.Political_Phase WHEN 'Transitional' THEN 0 WHEN 'Transitional phase 1st 5 months' THEN 1
       WHEN 'Transitional phase Last 5 months' THEN 2 WHEN 'Newly Elected' THEN 3 WHEN 'Unstable' THEN 4 END AS INTEGER) AS Phase_Number,
  CAST(b.band AS INTEGER) AS Result_Band,
  CAST(b.bl + b.al AS INTEGER) AS Budget_Academic_Score,
  CAST(CASE WHEN b.band = b.al THEN 1 ELSE 0 END AS INTEGER) AS GPA_Academic_Match,
  b.file_id,
  b.sheet_row
FROM banded b
CROSS JOIN first_intake fi
JOIN dict dc ON dc.col = 'Country' AND dc.v = coalesce(b.Country, 'nan')
JOIN dict dk ON dk.col = 'Course' AND dk.v = coalesce(b.Course, 'nan')
JOIN dict dp ON dp.col = 'Political_Phase' AND dp.v = coalesce(b.Political_Phase, 'nan')
JOIN dict di ON di.col = 'Institution' AND di.v = coalesce(b.Institution, 'nan')
