-- One row per model and manifest entry, with the manifest length.
SELECT model, CAST(pos - 1 AS INT) AS pos, features[pos] AS feature, CAST(len(features) AS INT) AS feature_count
FROM model_catalog, range(1, len(features) + 1) t(pos)
