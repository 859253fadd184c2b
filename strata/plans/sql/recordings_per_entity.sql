-- Number of subjects with exactly n recordings, for each n.
SELECT n_recordings, count(*) AS n_entities
FROM (SELECT id, count(*) AS n_recordings FROM recordings WHERE id IS NOT NULL GROUP BY id)
GROUP BY n_recordings
