-- The model with the highest rounded validation ROC-AUC (ties to the smaller name); none if no AUC.
WITH s AS (
    SELECT DISTINCT ON (model, id) model, id, label, score, prediction
    FROM model_scores
    WHERE score IS NOT NULL AND prediction IS NOT NULL AND split = 'validation'
),
c AS (
    SELECT model, count(*) AS n,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM s GROUP BY model
),
auc AS (
    SELECT p.model,
           sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) / count(*) AS roc_auc
    FROM s p JOIN s q ON p.model = q.model AND p.label = 1 AND q.label = 0
    GROUP BY p.model
),
m AS (
    SELECT c.model,
           round((tp + tn)::DOUBLE / n, 4) AS accuracy,
           round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END, 4) AS f1,
           round(auc.roc_auc, 4) AS roc_auc
    FROM c LEFT JOIN auc ON c.model = auc.model
)
SELECT model, accuracy, f1, roc_auc FROM m
WHERE roc_auc IS NOT NULL
ORDER BY roc_auc DESC, model
LIMIT 1
