-- ROC points: (0, 0), then one per distinct score (descending), collinear interior points dropped.
WITH s AS (SELECT run_id, model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL),
r AS (SELECT *,
        sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
        sum(pos) OVER (PARTITION BY run_id, model, split) AS P, sum(neg) OVER (PARTITION BY run_id, model, split) AS N,
        row_number() OVER w AS idx, count(*) OVER (PARTITION BY run_id, model, split) AS size,
        lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
      FROM s WINDOW w AS (PARTITION BY run_id, model, split ORDER BY score DESC)),
k AS (SELECT * FROM r WHERE P > 0 AND N > 0 AND (idx = 1 OR idx = size OR next_pos <> pos OR next_neg <> neg))
SELECT run_id, model, split, CAST(row_number() OVER (PARTITION BY run_id, model, split ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold, fps / N AS fpr, tps / P AS tpr FROM k
UNION ALL
SELECT DISTINCT run_id, model, split, CAST(0 AS INTEGER), CAST(NULL AS DOUBLE), 0.0, 0.0 FROM r WHERE P > 0 AND N > 0
