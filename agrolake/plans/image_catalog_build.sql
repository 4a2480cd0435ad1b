-- Catalog of the listed images: labels from the parent folder, split from a
-- keyed md5 draw over the path relative to /data/plant_images.
WITH p AS (SELECT DISTINCT file_path FROM image_files),
parts AS (
  SELECT file_path,
         split_part(file_path, '/', -1) AS filename,
         split_part(file_path, '/', -2) AS folder,
         CASE WHEN starts_with(file_path, '/data/plant_images/') THEN substr(file_path, 20)
              ELSE file_path END AS rel
  FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
),
drawn AS (
  SELECT *, CAST(CAST('0x' || substr(md5('split|42|' || rel), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296 AS u
  FROM parts
)
SELECT filename,
       CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 1), '_', ' ') ELSE folder END AS plant_name,
       CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 2), '_', ' ') ELSE 'Unknown' END AS disease_type,
       file_path,
       CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validation' ELSE 'test' END AS dataset_split
FROM drawn
