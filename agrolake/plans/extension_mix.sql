-- Distinct listed files by lower-cased extension.
WITH p AS (SELECT DISTINCT file_path, size_bytes FROM image_files),
e AS (
  SELECT CASE WHEN contains(split_part(file_path, '/', -1), '.')
              THEN lower(split_part(split_part(file_path, '/', -1), '.', -1)) ELSE '' END AS extension,
         size_bytes
  FROM p
)
SELECT extension, count(*) AS n_files, sum(size_bytes) AS n_bytes,
       extension IN ('jpg', 'jpeg', 'png') AS is_image
FROM e GROUP BY 1
