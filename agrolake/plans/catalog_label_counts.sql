-- Images per (plant_name, disease_type), in total and per split.
WITH p AS (SELECT DISTINCT file_path FROM image_files),
i AS (
  SELECT split_part(file_path, '/', -2) AS folder,
         CASE WHEN starts_with(file_path, '/data/plant_images/') THEN substr(file_path, 20) ELSE file_path END AS rel
  FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
),
l AS (
  SELECT CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 1), '_', ' ') ELSE folder END AS plant_name,
         CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 2), '_', ' ') ELSE 'Unknown' END AS disease_type,
         CAST(CAST('0x' || substr(md5('split|42|' || rel), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296 AS u
  FROM i
)
SELECT plant_name, disease_type, count(*) AS n_images,
       count(*) FILTER (WHERE u < 0.7) AS n_train,
       count(*) FILTER (WHERE u >= 0.7 AND u < 0.85) AS n_validation,
       count(*) FILTER (WHERE u >= 0.85) AS n_test
FROM l GROUP BY 1, 2
