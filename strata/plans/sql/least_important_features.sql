-- The 20 smallest |coefficients| per linear model, ascending, ties by name.
WITH imp AS (
    SELECT model, features[pos] AS feature, abs(coefficients[pos]) AS importance
    FROM model_catalog, range(1, len(features) + 1) t(pos)
    WHERE coefficients IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY importance ASC, feature) AS rank FROM imp)
SELECT model, feature, importance, CAST(rank AS INT) AS rank FROM r WHERE rank <= 20
