-- Numeric columns other than id and class, in table order, with their stored type.
WITH cols AS (
    SELECT column_name, column_type, row_number() OVER () AS ord FROM (DESCRIBE recordings)
)
SELECT column_name AS feature,
       CAST(row_number() OVER (ORDER BY ord) - 1 AS INT) AS pos,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM cols
WHERE column_name NOT IN ('id', 'class')
  AND column_type IN ('BIGINT', 'DOUBLE', 'INTEGER', 'FLOAT', 'SMALLINT')
