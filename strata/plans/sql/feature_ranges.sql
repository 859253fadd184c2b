-- Per feature of the raw rows: present, NULL and NaN counts; min, max, mean, sample stddev.
WITH long AS (
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (id, class)) AS DOUBLE) FROM recordings)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
),
v AS (SELECT feature, value, CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS x FROM long)
SELECT feature,
       count(x) AS n_present,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE (CAST(value AS VARCHAR) IN ('nan', '-nan'))) AS n_nan,
       min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev
FROM v GROUP BY feature
