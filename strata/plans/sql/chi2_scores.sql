-- Chi-squared score of each feature against the label over clean subjects, on min-max scaled values.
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
    SELECT class, feature, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
),
pos AS (
    SELECT column_name AS feature, CAST(row_number() OVER () - 2 AS INT) AS table_pos
    FROM (DESCRIBE recordings) WHERE column_name <> 'class'
),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi, sum(value) AS s, count(*) AS n FROM long GROUP BY feature),
c AS (SELECT feature, class, sum(value) AS s_c, count(*) AS n_c FROM long GROUP BY feature, class),
oe AS (
    SELECT c.feature, r.lo, r.hi,
           (c.s_c - c.n_c * r.lo) / (r.hi - r.lo) AS o,
           c.n_c / r.n * (r.s - r.n * r.lo) / (r.hi - r.lo) AS ex
    FROM c JOIN r USING (feature) WHERE r.hi > r.lo
)
SELECT pos.feature, pos.table_pos, s.score
FROM pos LEFT JOIN (SELECT feature, sum((o - ex) * (o - ex) / ex) AS score FROM oe GROUP BY feature) s USING (feature)
WHERE pos.table_pos >= 0
