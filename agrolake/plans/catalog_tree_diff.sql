WITH old AS (SELECT file_path, max(size_bytes) AS s FROM image_files
             WHERE regexp_matches(lower(split_part(file_path, '/', -1)), '\.(jpg|jpeg|png)$') GROUP BY 1),
     new AS (SELECT file_path, max(size_bytes) AS s FROM image_relisting
             WHERE regexp_matches(lower(split_part(file_path, '/', -1)), '\.(jpg|jpeg|png)$') GROUP BY 1)
SELECT file_path, CASE WHEN old.s IS NULL THEN 'added' WHEN new.s IS NULL THEN 'removed' ELSE 'resized' END AS change,
       old.s AS old_size_bytes, new.s AS new_size_bytes
FROM old FULL JOIN new USING (file_path)
WHERE old.s IS DISTINCT FROM new.s
