-- Share of each split among distinct image paths, against its target.
WITH p AS (SELECT DISTINCT file_path FROM image_files),
i AS (
  SELECT CASE WHEN starts_with(file_path, '/data/plant_images/') THEN substr(file_path, 20) ELSE file_path END AS rel
  FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
),
s AS (
  SELECT CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validation' ELSE 'test' END AS dataset_split
  FROM (SELECT CAST(CAST('0x' || substr(md5('split|42|' || rel), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296 AS u FROM i)
)
SELECT dataset_split, count(*) AS n_images,
       count(*) / sum(count(*)) OVER () AS share,
       CASE dataset_split WHEN 'train' THEN 0.7 WHEN 'validation' THEN 0.15 ELSE 0.15 END AS target
FROM s GROUP BY 1
