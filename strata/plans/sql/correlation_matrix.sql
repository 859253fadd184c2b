-- Pearson r of the first 20 columns of the raw rows (id included), all ordered pairs, NULL when undefined.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM recordings),
cols AS (
    SELECT column_name AS feature, CAST(row_number() OVER () - 1 AS INT) AS pos FROM (DESCRIBE recordings)
),
long AS (
    FROM (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) AS DOUBLE) FROM r)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rid))))
),
lp AS (
    SELECT rid, feature, value FROM long JOIN cols USING (feature)
    WHERE cols.pos < 20 AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
),
raw_pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r,
           stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb, count(*) AS n
    FROM lp a JOIN lp b ON a.rid = b.rid
    GROUP BY ALL
),
grid AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM cols a, cols b WHERE a.pos < 20 AND b.pos < 20)
SELECT g.feature_a, g.feature_b,
       CASE WHEN p.n IS NULL OR p.n < 2 OR p.sa = 0 OR p.sb = 0 OR CAST(p.r AS VARCHAR) IN ('nan', '-nan')
            THEN NULL ELSE p.r END AS r
FROM grid g LEFT JOIN raw_pairs p USING (feature_a, feature_b)
