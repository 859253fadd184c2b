-- Pearson r of every feature pair over the subjects where both means are present.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
positions AS (
    SELECT column_name AS feature, CAST(row_number() OVER () - 1 AS INT) AS pos
    FROM (DESCRIBE recordings) WHERE column_name NOT IN ('id', 'class')
),
long AS (
    SELECT id, feature, value
    FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
),
lp AS (SELECT long.*, positions.pos FROM long JOIN positions USING (feature) WHERE value IS NOT NULL),
raw_pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           corr(a.value, b.value) AS r, stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb, count(*) AS n
    FROM lp a JOIN lp b ON a.id = b.id AND a.pos < b.pos
    GROUP BY ALL
),
all_pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM positions a JOIN positions b ON a.pos < b.pos
)
SELECT p.feature_a, p.feature_b,
       CASE WHEN r.n IS NULL OR r.n < 2 OR r.sa = 0 OR r.sb = 0 OR CAST(r.r AS VARCHAR) IN ('nan', '-nan')
            THEN NULL ELSE r.r END AS r
FROM all_pairs p LEFT JOIN raw_pairs r USING (feature_a, feature_b)
