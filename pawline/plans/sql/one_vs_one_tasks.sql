-- Every unordered pair of classes a < b.
WITH valid AS (
  SELECT image_path FROM image_vectors
  WHERE features IS NOT NULL AND len(features) = 4096
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
  GROUP BY image_path
), named AS (
  SELECT regexp_replace(regexp_extract(image_path, '[^/]*$'), '[0-9]', '', 'g') AS d FROM valid
), labels AS (
  SELECT DISTINCT trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') AS label
  FROM named
)
SELECT a.label || '_vs._' || b.label AS task, 'ovo' AS kind, a.label AS class_a, b.label AS class_b
FROM labels a JOIN labels b ON a.label < b.label
WHERE a.label <> '' AND b.label <> ''
