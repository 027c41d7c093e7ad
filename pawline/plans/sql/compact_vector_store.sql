-- One row per photo: latest valid extraction, else latest row; with row and extraction counts.
WITH tagged AS (
  SELECT *, (features IS NOT NULL AND len(features) = 4096
             AND len(list_filter(features, lambda x: x IS NULL)) = 0)::INTEGER AS ok
  FROM image_vectors
)
SELECT image_path,
       arg_max(extracted_at, (ok, extracted_at)) AS extracted_at,
       arg_max(written_at, (ok, extracted_at)) AS written_at,
       arg_max_null(features, (ok, extracted_at)) AS features,
       count(*) AS n_rows, count(DISTINCT extracted_at) AS n_extractions
FROM tagged GROUP BY image_path
