-- Distinct invalid extractions with their first reason, and whether a later valid one exists.
WITH tagged AS (
  SELECT DISTINCT image_path, extracted_at,
         CASE WHEN features IS NULL THEN 'null_vector'
              WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
              WHEN len(features) <> 4096 THEN 'width' END AS reason,
         CASE WHEN features IS NULL THEN NULL ELSE len(features) END::INTEGER AS n_values
  FROM image_vectors
), good AS (
  SELECT image_path, max(extracted_at) AS last_good FROM tagged WHERE reason IS NULL GROUP BY image_path
)
SELECT t.image_path, t.extracted_at, t.reason, t.n_values,
       coalesce(g.last_good > t.extracted_at, false) AS superseded
FROM tagged t LEFT JOIN good g USING (image_path)
WHERE t.reason IS NOT NULL
