-- Share of correct predictions per run, model and split.
SELECT run_id, model, split, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
