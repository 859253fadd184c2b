-- Subjects (or the NULL-id group) with whole rows repeated exactly.
WITH d AS (SELECT *, count(*) AS copies FROM recordings GROUP BY ALL)
SELECT id, sum(copies) AS n_rows, count(*) AS n_distinct, sum(copies) - count(*) AS n_repeats
FROM d GROUP BY id HAVING sum(copies) > count(*)
