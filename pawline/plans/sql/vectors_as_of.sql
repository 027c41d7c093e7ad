-- Latest valid extraction per photo among rows landed by 2026-07-01 UTC.
WITH landed AS (
  SELECT * FROM image_vectors WHERE written_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), valid AS (
  SELECT * FROM landed
  WHERE features IS NOT NULL AND len(features) = 4096
    AND len(list_filter(features, lambda x: x IS NULL)) = 0
)
SELECT image_path, max(extracted_at) AS extracted_at,
       arg_max(written_at, extracted_at) AS written_at,
       arg_max(features, extracted_at)::DOUBLE[] AS features
FROM valid GROUP BY image_path
