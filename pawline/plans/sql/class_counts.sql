-- Examples per class, in total and per side of the 80/20 split.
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
  SELECT id, trim(CASE WHEN length(d) >= 4 THEN substr(d, 1, length(d) - 4) ELSE '' END, '_') AS label,
         ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT % 100 < 80 AS is_train
  FROM named
), counts AS (
  SELECT label, count(*) AS n_examples, count(*) FILTER (WHERE is_train) AS n_train,
         count(*) FILTER (WHERE NOT is_train) AS n_test
  FROM ex WHERE label <> '' GROUP BY label
)
SELECT label, n_examples, n_train, n_test, n_examples / sum(n_examples) OVER () AS share
FROM counts
