-- Latest valid extraction per photo, labelled by the photo-name rule (k = 4).
WITH valid AS (
  SELECT image_path, extracted_at, features
  FROM image_vectors
  WHERE features IS NOT NULL AND len(features) = 4096
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
), latest AS (
  SELECT image_path AS id, max(extracted_at) AS extracted_at,
         arg_max(features, extracted_at) AS features
  FROM valid GROUP BY image_path
), named AS (
  SELECT id, extracted_at, features,
         regexp_replace(regexp_extract(id, '[^/]*$'), '[0-9]', '', 'g') AS d
  FROM latest
)
SELECT id,
       trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') AS label,
       extracted_at, features::DOUBLE[] AS features
FROM named
WHERE trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') <> ''
