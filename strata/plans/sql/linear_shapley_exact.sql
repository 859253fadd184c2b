-- Exact Shapley values of each catalog linear model's probability over the explanation sample.
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
clean AS (SELECT * FROM e WHERE class IN (0, 1) AND COLUMNS(* EXCLUDE (id, class)) IS NOT NULL),
ranked AS (
    SELECT id, CAST(class AS INT) AS class,
           row_number() OVER (ORDER BY md5('10:' || CAST(id AS VARCHAR)), id) AS rn,
           count(*) OVER () AS n
    FROM clean
),
validation AS (SELECT id, class FROM ranked WHERE rn <= ceil(0.2 * n)),
long AS (
    SELECT id, feature, value FROM e UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
),
terms AS (
    SELECT model, intercept, CAST(j - 1 AS INT) AS j, features[j] AS feature, coefficients[j] AS coef,
           len(features) AS d
    FROM model_catalog, range(1, len(features) + 1) t(j)
    WHERE coefficients IS NOT NULL
),
sample AS (SELECT id FROM validation ORDER BY md5('0:' || CAST(id AS VARCHAR)), id LIMIT 50),
xv AS (
    SELECT t.model, t.j, t.coef, t.intercept, t.d, l.id, l.value
    FROM terms t JOIN long l ON l.feature = t.feature WHERE l.id IN (SELECT id FROM sample)
),
complete AS (SELECT model, id FROM xv GROUP BY model, id HAVING count(value) = any_value(d)),
x AS (SELECT xv.* FROM xv JOIN complete USING (model, id)),
coalitions AS (SELECT DISTINCT model, d, s FROM terms, range(0, CAST(pow(2, d) AS BIGINT)) t(s)),
margins AS (
    SELECT c.model, c.s, xr.id AS row_id, xb.id AS bg_id,
           any_value(xr.intercept) + sum(xr.coef * CASE WHEN (c.s >> xr.j) & 1 = 1 THEN xr.value ELSE xb.value END) AS m
    FROM coalitions c
    JOIN x xr ON xr.model = c.model
    JOIN x xb ON xb.model = c.model AND xb.j = xr.j
    GROUP BY c.model, c.s, xr.id, xb.id
),
v AS (SELECT model, s, row_id AS id, avg(1 / (1 + exp(-m))) AS v FROM margins GROUP BY model, s, row_id),
phi AS (
    SELECT a.model, a.id, t.j,
           sum(CAST(factorial(CAST(bit_count(a.s) AS INTEGER)) * factorial(CAST(t.d - bit_count(a.s) - 1 AS INTEGER)) AS DOUBLE)
               / CAST(factorial(CAST(t.d AS INTEGER)) AS DOUBLE) * (b.v - a.v)) AS phi
    FROM v a
    JOIN terms t ON t.model = a.model AND (a.s >> t.j) & 1 = 0
    JOIN v b ON b.model = a.model AND b.id = a.id AND b.s = a.s | (1 << t.j)
    GROUP BY a.model, a.id, t.j
)
SELECT phi.model, phi.id, t.feature, x.value, phi.phi, base.v AS base_value
FROM phi
JOIN terms t ON t.model = phi.model AND t.j = phi.j
JOIN x ON x.model = phi.model AND x.id = phi.id AND x.j = phi.j
JOIN v base ON base.model = phi.model AND base.id = phi.id AND base.s = 0
