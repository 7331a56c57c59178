-- Result of the score_auc job over the input tables (DuckDB dialect).
WITH scored AS (
  SELECT avg_sentence_length::DOUBLE AS s, importance AS y
  FROM labelled_features
  WHERE importance IN (0, 1) AND avg_sentence_length IS NOT NULL
),
per_score AS (
  SELECT s, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM scored GROUP BY s
),
totals AS (SELECT coalesce(sum(np), 0) AS p, coalesce(sum(nn), 0) AS n FROM per_score),
wins AS (
  SELECT sum(a.np * b.nn * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END) AS w
  FROM per_score a, per_score b
)
SELECT p::BIGINT AS positives, n::BIGINT AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END::DOUBLE AS auc
FROM totals, wins
