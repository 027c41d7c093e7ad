-- 80/20 split on the first 8 hex digits of md5('42:' || id).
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
SELECT id, label,
       CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM ex WHERE label <> ''
