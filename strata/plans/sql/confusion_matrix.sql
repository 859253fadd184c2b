-- Zero-filled 2 x 2 counts of (actual, predicted) per model on the validation subjects.
WITH s AS (
    SELECT DISTINCT ON (model, id) model, id, label, score, prediction
    FROM model_scores
    WHERE score IS NOT NULL AND prediction IS NOT NULL AND split = 'validation'
),
grid AS (
    SELECT m.model, a.actual, p.predicted
    FROM (SELECT DISTINCT model FROM s) m, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
)
SELECT g.model, g.actual::INT AS actual, g.predicted::INT AS predicted, count(s.id) AS n
FROM grid g LEFT JOIN s ON s.model = g.model AND s.label = g.actual AND s.prediction = g.predicted
GROUP BY g.model, g.actual, g.predicted
