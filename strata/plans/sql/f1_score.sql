-- Positive-class F1 per model on the validation subjects, 0 when undefined, to 4 places.
WITH s AS (
    SELECT DISTINCT ON (model, id) model, id, label, score, prediction
    FROM model_scores
    WHERE score IS NOT NULL AND prediction IS NOT NULL AND split = 'validation'
),
c AS (
    SELECT model,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM s GROUP BY model
)
SELECT model, round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END, 4) AS f1
FROM c
