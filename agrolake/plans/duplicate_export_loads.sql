-- Export files in which some row occurs more than once.
WITH g AS (SELECT *, count(*) AS copies FROM sensor_readings GROUP BY ALL)
SELECT source_file, min(regexp_replace(sensor_id, '^\s+|\s+$', '', 'g')) AS sensor_id,
       sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct
FROM g GROUP BY source_file HAVING sum(copies) > count(*)
