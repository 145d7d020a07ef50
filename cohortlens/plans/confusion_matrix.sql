-- Counts by actual and predicted class, all four cells per group.
WITH g AS (SELECT DISTINCT run_id, model, split FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1)),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted)),
c AS (SELECT run_id, model, split, label AS actual, prediction AS predicted, count(*) AS n
      FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL)
SELECT g.run_id, g.model, g.split, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN cells LEFT JOIN c ON c.run_id = g.run_id AND c.model = g.model AND c.split = g.split
  AND c.actual = cells.actual AND c.predicted = cells.predicted
