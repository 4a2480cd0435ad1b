-- Images that are empty files or hidden '.' files.
WITH p AS (SELECT DISTINCT file_path, size_bytes FROM image_files),
i AS (
  SELECT file_path, size_bytes, split_part(file_path, '/', -1) AS filename FROM p
  WHERE ends_with(lower(split_part(file_path, '/', -1)), '.jpg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.jpeg')
     OR ends_with(lower(split_part(file_path, '/', -1)), '.png')
)
SELECT file_path, size_bytes, size_bytes = 0 AS zero_bytes, starts_with(filename, '.') AS hidden_name
FROM i WHERE size_bytes = 0 OR starts_with(filename, '.')
