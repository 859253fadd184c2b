-- Each subject's means of the forest manifest features, in manifest order, as one list.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
long AS (
    SELECT id, feature, value FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
),
manifest AS (
    SELECT CAST(j AS INT) AS j, features[j] AS feature
    FROM model_catalog, range(1, len(features) + 1) t(j) WHERE model = 'random_forest'
)
SELECT l.id, list(l.value ORDER BY m.j) AS "values"
FROM long l JOIN manifest m USING (feature)
GROUP BY l.id
