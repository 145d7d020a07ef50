-- Share of each label value among labelled rows.
SELECT Continuation, count(*) AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM {prepared} p WHERE Continuation IS NOT NULL GROUP BY ALL
