-- Whether each manifest feature names a column of the recordings exactly (case-sensitive).
WITH cols AS (SELECT column_name FROM (DESCRIBE recordings))
SELECT model, CAST(pos - 1 AS INT) AS pos, features[pos] AS feature,
       EXISTS (SELECT 1 FROM cols WHERE cols.column_name = features[pos]) AS present
FROM model_catalog, range(1, len(features) + 1) t(pos)
