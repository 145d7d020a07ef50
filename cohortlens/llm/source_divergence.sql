-- For every source of every language: its divergence from the language's other sources,
-- and the 200 terms by which it differs most from the language.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(CASE WHEN text IS NULL THEN [''] ELSE
      regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') || [''] END) AS term
  FROM documents
),
groups AS (SELECT DISTINCT lang, source FROM docs),
kept AS (SELECT lang, term FROM docs WHERE term <> '' GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counts AS (SELECT lang, source, term, count(*) AS n FROM docs JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (
  SELECT g.lang, source, term, coalesce(n, 0) AS n
  FROM groups g JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
),
shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER one + count(*) OVER one) AS p
  FROM grid WINDOW one AS (PARTITION BY lang, source)
),
lang_counts AS (SELECT lang, term, sum(n) AS n FROM grid GROUP BY ALL),
lang_shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER one + count(*) OVER one) AS q
  FROM lang_counts WINDOW one AS (PARTITION BY lang)
),
pair_values AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pair_values v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q
  FROM shares JOIN lang_shares l USING (lang, term) WHERE shares.n > 0 AND p > q
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200
