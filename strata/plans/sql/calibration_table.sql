-- Per model and tenth of the probability range: rows, mean score, observed positive rate.
WITH s AS (
    SELECT DISTINCT ON (model, id) model, id, label, score, prediction
    FROM model_scores
    WHERE score IS NOT NULL AND prediction IS NOT NULL AND split = 'validation'
),
b AS (SELECT *, CAST(greatest(least(floor(score * 10), 9), 0) AS INT) AS bin FROM s)
SELECT model, bin, bin / 10 AS lower, (bin + 1) / 10 AS upper, count(*) AS n,
       avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS positive_rate
FROM b GROUP BY model, bin
