-- Label index per task: the more frequent training label gets 0, ties to the smaller label.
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
  SELECT label, count(*) FILTER (WHERE is_train) AS tr FROM ex WHERE label <> '' GROUP BY label
), sides AS (
  SELECT a.label || '_vs._' || b.label AS task, a.label AS task_label, a.tr AS n_train
  FROM c a JOIN c b ON a.label < b.label
  UNION ALL
  SELECT a.label || '_vs._' || b.label, b.label, b.tr FROM c a JOIN c b ON a.label < b.label
  UNION ALL
  SELECT label || '_vs._All', label, tr FROM c
  UNION ALL
  SELECT label || '_vs._All', 'All', (SELECT sum(tr) FROM c) - tr FROM c
)
SELECT task, task_label, n_train::BIGINT AS n_train,
       (row_number() OVER (PARTITION BY task ORDER BY n_train DESC, task_label COLLATE "binary") - 1)::DOUBLE
         AS label_index
FROM sides WHERE n_train > 0
