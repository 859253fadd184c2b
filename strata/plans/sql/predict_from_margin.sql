-- Margins of each catalog linear model, turned into rounded class probabilities.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
long AS (
    SELECT id, feature, value FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
),
terms AS (
    SELECT model, intercept, features[pos] AS feature, coefficients[pos] AS coef, len(features) AS k
    FROM model_catalog, range(1, len(features) + 1) t(pos)
    WHERE coefficients IS NOT NULL
),
margins AS (
    SELECT t.model, l.id, any_value(t.intercept) + sum(t.coef * l.value) AS margin
    FROM terms t JOIN long l ON l.feature = t.feature
    GROUP BY t.model, l.id
    HAVING count(l.value) = any_value(t.k)
)
SELECT model, id, margin, round(1 / (1 + exp(-margin)), 4) AS probability_disease,
       round(1 - round(1 / (1 + exp(-margin)), 4), 4) AS probability_healthy
FROM margins
