-- Training and test rows per task and per side.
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
), c AS (
  SELECT label, count(*) FILTER (WHERE is_train) AS tr, count(*) FILTER (WHERE NOT is_train) AS te
  FROM ex WHERE label <> '' GROUP BY label
), tasks AS (
  SELECT a.label || '_vs._' || b.label AS task, a.tr AS tra, b.tr AS trb, a.te + b.te AS n_test
  FROM c a JOIN c b ON a.label < b.label
  UNION ALL
  SELECT a.label || '_vs._All', a.tr, (SELECT sum(tr) FROM c) - a.tr, (SELECT sum(te) FROM c)
  FROM c a
)
SELECT task, (tra + trb)::BIGINT AS n_train, n_test::BIGINT AS n_test, tra::BIGINT AS n_train_a,
       trb::BIGINT AS n_train_b, tra > 0 AND trb > 0 AS trainable
FROM tasks
