-- Distinct listed paths whose lower-cased form is shared with another distinct path.
WITH p AS (SELECT DISTINCT file_path, lower(file_path) AS clash_key FROM image_files),
k AS (SELECT clash_key, count(*) AS n_variants FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT p.file_path, p.clash_key, k.n_variants FROM p JOIN k USING (clash_key)
