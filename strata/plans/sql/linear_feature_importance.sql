-- |coefficient| of each manifest feature of each catalog model with coefficients.
SELECT model, features[pos] AS feature, abs(coefficients[pos]) AS importance
FROM model_catalog, range(1, len(features) + 1) t(pos)
WHERE coefficients IS NOT NULL
