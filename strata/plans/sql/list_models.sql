-- Every catalog row with its manifest size.
SELECT model, kind, path, CAST(len(features) AS INT) AS n_features, saved_at FROM model_catalog
