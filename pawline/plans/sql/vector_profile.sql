-- Width, zeros, largest value and length of each example's vector.
WITH valid AS (
  SELECT image_path, extracted_at, features FROM image_vectors
  WHERE features IS NOT NULL AND len(features) = 4096
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
), latest AS (
  SELECT image_path AS id, arg_max(features, extracted_at)::DOUBLE[] AS f FROM valid GROUP BY image_path
), named AS (
  SELECT id, f, regexp_replace(regexp_extract(id, '[^/]*$'), '[0-9]', '', 'g') AS d FROM latest
)
SELECT id, len(f)::INTEGER AS n_values, len(list_filter(f, lambda x: x = 0))::INTEGER AS n_zero,
       len(list_filter(f, lambda x: x = 0)) / len(f) AS zero_fraction,
       list_max(f) AS max_value, sqrt(list_sum(list_transform(f, lambda x: x * x))) AS l2_norm
FROM named
WHERE trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') <> ''
