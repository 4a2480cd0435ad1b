-- Image file names held by two or more distinct folders.
WITH p AS (SELECT DISTINCT file_path FROM image_files),
i AS (
  SELECT split_part(file_path, '/', -1) AS filename, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder_dir, file_path
  FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
)
SELECT filename, count(DISTINCT folder_dir) AS n_folders, count(DISTINCT file_path) AS n_files
FROM i GROUP BY filename HAVING count(DISTINCT folder_dir) >= 2
