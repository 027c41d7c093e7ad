-- Species of every example's breed; NULL when the breed is not listed.
WITH valid AS (
  SELECT image_path FROM image_vectors
  WHERE features IS NOT NULL AND len(features) = 4096
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
  GROUP BY image_path
), named AS (
  SELECT image_path AS id,
         regexp_replace(regexp_extract(image_path, '[^/]*$'), '[0-9]', '', 'g') AS d
  FROM valid
), ex AS (
  SELECT id, trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') AS label
  FROM named
)
SELECT ex.id, ex.label, g.species
FROM ex LEFT JOIN breed_groups g ON g.breed = ex.label
WHERE ex.label <> ''
