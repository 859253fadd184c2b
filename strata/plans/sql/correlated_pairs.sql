-- Feature pairs (table order) whose Pearson r over the clean subjects is strictly above 0.7.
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
clean AS (SELECT * FROM e WHERE class IN (0, 1) AND COLUMNS(* EXCLUDE (id, class)) IS NOT NULL),
long AS (
    SELECT id, feature, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
),
lp AS (SELECT long.*, positions.pos FROM long JOIN positions USING (feature)),
raw_pairs AS (
    SELECT a.pos AS pos_a, b.pos AS pos_b, a.feature AS feature_a, b.feature AS feature_b,
           corr(a.value, b.value) AS r, stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb, count(*) AS n
    FROM lp a JOIN lp b ON a.id = b.id AND a.pos < b.pos
    GROUP BY ALL
),
pairs AS (
    SELECT pos_a, pos_b, feature_a, feature_b,
           CASE WHEN n < 2 OR sa = 0 OR sb = 0 OR CAST(r AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE r END AS r
    FROM raw_pairs
)
SELECT feature_a, feature_b, r FROM pairs WHERE r > 0.7
