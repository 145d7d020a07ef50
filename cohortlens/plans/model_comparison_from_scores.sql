-- Held-out metrics per run and model from the score log.
WITH v AS (SELECT * FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1)),
keys AS (SELECT DISTINCT run_id, model FROM v),
acc AS (SELECT run_id, model,
          avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'validation') AS validation_accuracy,
          avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS test_accuracy
        FROM v GROUP BY ALL),
c AS (SELECT run_id, model,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM v WHERE split = 'test' GROUP BY ALL),
s AS (SELECT run_id, model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM v WHERE split = 'test' GROUP BY ALL),
r AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id, model ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM s),
a AS (SELECT run_id, model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (above + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM r GROUP BY ALL)
SELECT k.run_id, k.model, acc.validation_accuracy, acc.test_accuracy,
  coalesce(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END, 0.0) AS precision,
  coalesce(CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, 0.0) AS recall,
  coalesce(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END, 0.0) AS f1,
  a.roc_auc
FROM keys k LEFT JOIN acc USING (run_id, model) LEFT JOIN c USING (run_id, model) LEFT JOIN a USING (run_id, model)
