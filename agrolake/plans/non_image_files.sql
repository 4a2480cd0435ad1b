-- Listed files whose lower-cased name ends with none of the image suffixes.
WITH p AS (SELECT DISTINCT file_path, size_bytes FROM image_files),
n AS (SELECT file_path, split_part(file_path, '/', -1) AS filename, size_bytes FROM p)
SELECT file_path, filename,
       CASE WHEN contains(filename, '.') THEN lower(split_part(filename, '.', -1)) ELSE '' END AS extension,
       size_bytes
FROM n
WHERE NOT (ends_with(lower(filename), '.jpg') OR ends_with(lower(filename), '.jpeg') OR ends_with(lower(filename), '.png'))
