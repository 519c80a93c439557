-- Removed, added and matched row counts per consecutive export pair.
WITH a AS (
  SELECT *,
    regexp_replace(task_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS task_key,
    regexp_replace(rsrc_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS rsrc_key,
    regexp_replace(user_field_130, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_key,
    regexp_replace(rsrc_type, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS type_clean,
    lower(regexp_replace(rsrc_type, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS type_key,
    CASE WHEN regexp_full_match(regexp_replace(target_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(target_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS budgeted,
    CASE WHEN regexp_full_match(regexp_replace(act_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(act_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS actual,
    CASE WHEN regexp_full_match(regexp_replace(remain_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(remain_qty, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS remaining
  FROM (SELECT DISTINCT ON (row_ord) * FROM assignments)
),
f AS (
  SELECT proj_id, source_file, min(data_date) AS data_date FROM a GROUP BY proj_id, source_file
),
p AS (
  SELECT proj_id, before_file, after_file FROM (
    SELECT proj_id, source_file AS after_file,
      lag(source_file) OVER (PARTITION BY proj_id ORDER BY data_date, source_file) AS before_file
    FROM f) WHERE before_file IS NOT NULL
),
c AS (SELECT source_file, task_key, rsrc_key, count(*) AS cnt FROM a GROUP BY ALL),
b AS (SELECT p.after_file, c.task_key, c.rsrc_key, c.cnt FROM c JOIN p ON c.source_file = p.before_file),
l AS (SELECT p.after_file, c.task_key, c.rsrc_key, c.cnt FROM c JOIN p ON c.source_file = p.after_file),
j AS (
  SELECT coalesce(b.after_file, l.after_file) AS after_file, b.cnt AS bn, l.cnt AS ln
  FROM b FULL OUTER JOIN l ON b.after_file = l.after_file AND b.task_key IS NOT DISTINCT FROM l.task_key
    AND b.rsrc_key IS NOT DISTINCT FROM l.rsrc_key
),
g AS (
  SELECT after_file, sum(CASE WHEN ln IS NULL THEN bn ELSE 0 END) AS removed_rows,
    sum(CASE WHEN bn IS NULL THEN ln ELSE 0 END) AS added_rows, sum(coalesce(bn * ln, 0)) AS both_rows
  FROM j GROUP BY after_file
)
SELECT p.proj_id, p.before_file, p.after_file, CAST(coalesce(g.removed_rows, 0) AS BIGINT) AS removed_rows,
  CAST(coalesce(g.added_rows, 0) AS BIGINT) AS added_rows, CAST(coalesce(g.both_rows, 0) AS BIGINT) AS both_rows
FROM p LEFT JOIN g ON g.after_file = p.after_file
