-- Continuation count, labelled rows and rounded rate by budget level within each cohort.
SELECT Dataset_Type, Budget_Level, CAST(coalesce(sum(Continuation), 0) AS BIGINT) AS continued, count(Continuation) AS total,
       CASE WHEN count(Continuation) > 0 THEN round_even(CAST(sum(Continuation) AS DOUBLE) / count(Continuation) * 100 * 100, 0) / 100 END AS rate_pct
FROM {prepared} p WHERE Budget_Level IS NOT NULL GROUP BY ALL
