-- Validation metrics of each catalog linear model on the held-out clean subjects.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
clean AS (SELECT * FROM e WHERE class IN (0, 1) AND COLUMNS(* EXCLUDE (id, class)) IS NOT NULL),
ranked AS (
    SELECT id, CAST(class AS INT) AS class,
           row_number() OVER (ORDER BY md5('10:' || CAST(id AS VARCHAR)), id) AS rn,
           count(*) OVER () AS n
    FROM clean
),
validation AS (SELECT id, class FROM ranked WHERE rn <= ceil(0.2 * n)),
long AS (
    SELECT id, feature, value FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
),
terms AS (
    SELECT model, intercept, CAST(j - 1 AS INT) AS j, features[j] AS feature, coefficients[j] AS coef,
           len(features) AS d
    FROM model_catalog, range(1, len(features) + 1) t(j)
    WHERE coefficients IS NOT NULL
),
margins AS (
    SELECT t.model, l.id, any_value(t.intercept) + sum(t.coef * l.value) AS margin
    FROM terms t JOIN long l ON l.feature = t.feature
    WHERE l.id IN (SELECT id FROM validation)
    GROUP BY t.model, l.id
    HAVING count(l.value) = any_value(t.d)
),
s AS (
    SELECT m.model, m.id, v.class AS label, 1 / (1 + exp(-m.margin)) AS score,
           CASE WHEN 1 / (1 + exp(-m.margin)) > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM margins m JOIN validation v USING (id)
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
)
SELECT c.model, c.n,
       round((tp + tn)::DOUBLE / n, 4) AS accuracy,
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END, 4) AS f1,
       round(auc.roc_auc, 4) AS roc_auc
FROM c LEFT JOIN auc ON c.model = auc.model
