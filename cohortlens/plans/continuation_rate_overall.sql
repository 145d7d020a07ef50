-- Continuation percentage per cohort and overall.
SELECT Dataset_Type, count(Continuation) AS labelled, avg(Continuation) * 100 AS rate_pct FROM {prepared} p GROUP BY ALL
UNION ALL SELECT 'All', count(Continuation), avg(Continuation) * 100 FROM {prepared} p
