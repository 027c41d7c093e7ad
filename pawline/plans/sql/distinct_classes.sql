-- Distinct labels of the examples in code-point order.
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
SELECT label, (row_number() OVER (ORDER BY label COLLATE "binary"))::INTEGER AS class_rank
FROM labels WHERE label <> ''
