-- The closest non-decreasing fit at score i is the largest, over first scores a <= i, of the smallest
-- positive rate among the ranges from a to any b >= i.
WITH scored AS (
  SELECT DISTINCT model, id, label, score
  FROM model_scores
  WHERE split = 'validation' AND score IS NOT NULL AND prediction IS NOT NULL
),
counted AS (
  SELECT model, score, count(*) AS n, count(*) FILTER (label = 1) AS n_positive
  FROM scored GROUP BY model, score
),
summed AS (
  SELECT *, sum(n) OVER upto AS total, sum(n_positive) OVER upto AS positives
  FROM counted WINDOW upto AS (PARTITION BY model ORDER BY score)
),
smallest AS (
  SELECT b.model, b.score,
    min((b.positives - a.positives + a.n_positive) / (b.total - a.total + a.n))
      OVER (PARTITION BY b.model, a.score ORDER BY b.score DESC) AS rate
  FROM summed a JOIN summed b ON a.model = b.model AND a.score <= b.score
)
SELECT model, score, n, n_positive, max(rate) AS calibrated
FROM counted JOIN smallest USING (model, score)
GROUP BY model, score, n, n_positive
