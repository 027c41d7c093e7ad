-- Label of every vector file by the file-name rule (k = 9).
WITH named AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM feature_files
), stripped AS (
  SELECT path, file_name, regexp_replace(file_name, '[0-9]', '', 'g') AS d FROM named
)
SELECT path, file_name,
       trim(CASE WHEN length(d) >= 9 THEN substr(d, 1, length(d) - 9) ELSE '' END, '_') AS label
FROM stripped
