-- Per-class metrics, accuracy, macro and weighted averages per group.
WITH c AS (
  SELECT run_id, model, split, count(*) AS rows,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
),
m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1_0,
    (tp + tn) / rows AS acc
  FROM c
)
SELECT run_id, model, split, '0' AS class_label, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support FROM m
UNION ALL SELECT run_id, model, split, '1', p1, r1, f1_1, tp + fn FROM m
UNION ALL SELECT run_id, model, split, 'accuracy', acc, acc, acc, rows FROM m
UNION ALL SELECT run_id, model, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows FROM m
UNION ALL SELECT run_id, model, split, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / rows,
  (r0 * (tn + fp) + r1 * (tp + fn)) / rows, (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / rows, rows FROM m
