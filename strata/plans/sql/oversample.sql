-- Every training subject once (draw NULL) plus deficit draws of minority subjects by md5('0:<j>').
WITH e AS (
    SELECT id,
           avg(CASE WHEN (CAST(CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL
                    ELSE CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) END)
    FROM recordings WHERE id IS NOT NULL GROUP BY id
),
clean AS (
    SELECT * FROM e WHERE class IN (0, 1) AND COLUMNS(* EXCLUDE (id, class)) IS NOT NULL
),
ranked AS (
    SELECT id, CAST(class AS INT) AS class,
           row_number() OVER (ORDER BY md5('10:' || CAST(id AS VARCHAR)), id) AS rn,
           count(*) OVER () AS n
    FROM clean
),
split AS (
    SELECT id, CASE WHEN rn <= ceil(0.2 * n) THEN 'validation' ELSE 'train' END AS split, class FROM ranked
),
train AS (SELECT id, class FROM split WHERE split = 'train'),
counts AS (SELECT class, count(*) AS n FROM train GROUP BY class),
minority AS (SELECT class, n AS m FROM counts ORDER BY n, class LIMIT 1),
majority AS (SELECT n FROM counts ORDER BY n DESC, class DESC LIMIT 1),
pool AS (
    SELECT t.id, t.class, row_number() OVER (ORDER BY t.id) - 1 AS idx
    FROM train t JOIN minority USING (class)
),
draws AS (
    SELECT CAST(j AS INT) AS draw,
           CAST(('0x' || substr(md5('0:' || CAST(j AS VARCHAR)), 1, 15)) AS UBIGINT) % (SELECT m FROM minority) AS idx
    FROM range(0, (SELECT n FROM majority) - (SELECT m FROM minority)) t(j)
)
SELECT id, class, NULL::INT AS draw FROM train
UNION ALL
SELECT p.id, p.class, d.draw FROM draws d JOIN pool p USING (idx)
