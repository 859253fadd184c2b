-- Problem rows per (id, reason): null_id, missing_value, label_conflict.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM recordings),
long AS (
    FROM (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid, id, class)) AS DOUBLE) FROM r)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rid))))
),
miss AS (
    SELECT rid, bool_or(value IS NULL OR CAST(value AS VARCHAR) IN ('nan', '-nan')) AS missing
    FROM long GROUP BY rid
),
flagged AS (SELECT r.id, r.class, miss.missing FROM r JOIN miss USING (rid)),
conflicts AS (
    SELECT id FROM recordings WHERE id IS NOT NULL GROUP BY id HAVING min(class) <> max(class)
)
SELECT NULL::BIGINT AS id, 'null_id' AS reason, count(*) AS n_rows FROM flagged WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT id, 'missing_value', count(*) FROM flagged WHERE id IS NOT NULL AND missing GROUP BY id
UNION ALL
SELECT f.id, 'label_conflict', count(*) FROM flagged f JOIN conflicts c ON f.id = c.id GROUP BY f.id
