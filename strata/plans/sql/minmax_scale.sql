-- Each feature of the clean subjects scaled to [0, 1]; a constant feature scales to 0.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
clean AS (
    SELECT * FROM e WHERE class IN (0, 1) AND COLUMNS(* EXCLUDE (id, class)) IS NOT NULL
),
long AS (
    SELECT id, feature, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature)
SELECT id, feature, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled
FROM long JOIN r USING (feature)
