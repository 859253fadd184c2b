-- Per column of the raw table: position, row count, column count, NULL-or-NaN cells.
WITH cols AS (
    SELECT column_name, CAST(row_number() OVER () - 1 AS INT) AS position FROM (DESCRIBE recordings)
),
long AS (
    FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM recordings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
m AS (
    SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL OR (CAST(value AS VARCHAR) IN ('nan', '-nan'))) AS missing
    FROM long GROUP BY column_name
)
SELECT cols.column_name AS "column", cols.position, m.n_rows,
       CAST((SELECT count(*) FROM cols) AS INT) AS n_columns, m.missing
FROM cols JOIN m USING (column_name)
