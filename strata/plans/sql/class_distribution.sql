-- Rows per class with their share; classes named by value; rank 1 is the largest.
SELECT CAST(class AS INT) AS class,
       CASE class WHEN 1 THEN 'Disease' WHEN 0 THEN 'Healthy' END AS class_name,
       count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, class) AS INT) AS rank
FROM recordings GROUP BY class
