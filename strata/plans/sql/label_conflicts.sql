-- Subjects whose recordings carry both labels.
SELECT id, count(*) AS n_recordings,
       count(*) FILTER (WHERE class = 1) AS n_positive,
       count(*) FILTER (WHERE class = 1) / count(*) AS mean_class
FROM recordings WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) FILTER (WHERE class = 1) > 0 AND count(*) FILTER (WHERE class = 0) > 0
