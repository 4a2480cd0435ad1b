-- Image folders (path between the root and the file name) with their labels and image counts.
WITH p AS (SELECT DISTINCT file_path FROM image_files),
i AS (
  SELECT file_path, split_part(file_path, '/', -2) AS folder,
         CASE WHEN starts_with(file_path, '/data/plant_images/') THEN substr(file_path, 20) ELSE file_path END AS rel
  FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
)
SELECT CASE WHEN contains(rel, '/') THEN regexp_extract(rel, '^(.*)/[^/]*$', 1) ELSE '' END AS folder_path,
       folder,
       CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 1), '_', ' ') ELSE folder END AS plant_name,
       CASE WHEN contains(folder, '___') THEN replace(split_part(folder, '___', 2), '_', ' ') ELSE 'Unknown' END AS disease_type,
       count(*) AS n_images
FROM i GROUP BY 1, 2, 3, 4
