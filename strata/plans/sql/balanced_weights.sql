-- Weight n / (2 n_c) for each training subject.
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
train AS (SELECT id, class FROM split WHERE split = 'train')
SELECT id, class, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY class)) AS weight FROM train
