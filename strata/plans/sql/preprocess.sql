-- Clean subjects in long form over the selected features: id, feature, manifest pos, mean, class.
WITH RECURSIVE e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
positions AS MATERIALIZED (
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
),
edges AS MATERIALIZED (SELECT pos_a AS a, pos_b AS b FROM pairs WHERE r > 0.7),
walk(pos, kept) AS (
    SELECT 0, [0]
    UNION ALL
    SELECT w.pos + 1,
           CASE WHEN EXISTS (SELECT 1 FROM edges WHERE edges.b = w.pos + 1 AND list_contains(w.kept, edges.a))
                THEN w.kept ELSE list_append(w.kept, w.pos + 1) END
    FROM walk w WHERE w.pos + 1 < (SELECT count(*) FROM positions)
),
survivors AS (SELECT unnest(kept) AS table_pos FROM (SELECT kept FROM walk ORDER BY pos DESC LIMIT 1)),
pruned AS (
    SELECT positions.feature, CAST(survivors.table_pos AS INT) AS table_pos,
           CAST(row_number() OVER (ORDER BY survivors.table_pos DESC) - 1 AS INT) AS out_pos
    FROM survivors JOIN positions ON positions.pos = survivors.table_pos
),
long_c AS (
    SELECT class, feature, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi, sum(value) AS s, count(*) AS n FROM long_c GROUP BY feature),
per_class AS (SELECT feature, class, sum(value) AS s_c, count(*) AS n_c FROM long_c GROUP BY feature, class),
oe AS (
    SELECT per_class.feature,
           (s_c - n_c * lo) / (hi - lo) AS o,
           n_c / n * (s - n * lo) / (hi - lo) AS ex
    FROM per_class JOIN rng USING (feature) WHERE hi > lo
),
chi AS (SELECT feature, sum((o - ex) * (o - ex) / ex) AS score FROM oe GROUP BY feature),
best AS (
    SELECT pruned.feature, pruned.out_pos, chi.score,
           row_number() OVER (
               ORDER BY round(chi.score, 11 - CAST(floor(log10(abs(chi.score))) AS INT)) DESC NULLS LAST,
                        pruned.out_pos DESC) AS rk
    FROM pruned LEFT JOIN chi USING (feature)
),
selected AS (
    SELECT feature, CAST(row_number() OVER (ORDER BY out_pos) - 1 AS INT) AS pos, score
    FROM best WHERE rk <= 30
),
lv AS (
    SELECT id, CAST(class AS INT) AS class, feature, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, class))))
)
SELECT lv.id, lv.feature, selected.pos, lv.value, lv.class FROM lv JOIN selected USING (feature)
