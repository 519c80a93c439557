-- Removed, added and matched rows of every consecutive export pair.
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
b AS (SELECT p.proj_id, p.before_file, p.after_file, a.task_key, a.rsrc_key, a.row_ord, a.target_qty FROM a JOIN p ON a.source_file = p.before_file),
l AS (SELECT p.proj_id, p.before_file, p.after_file, a.task_key, a.rsrc_key, a.row_ord, a.target_qty FROM a JOIN p ON a.source_file = p.after_file)
SELECT b.proj_id, b.before_file, b.after_file, 'removed' AS side, b.task_key AS task_id, b.rsrc_key AS rsrc_id,
  b.row_ord AS before_row_ord, CAST(NULL AS BIGINT) AS after_row_ord, b.target_qty AS before_target_qty, CAST(NULL AS VARCHAR) AS after_target_qty
FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.after_file = b.after_file AND l.task_key IS NOT DISTINCT FROM b.task_key AND l.rsrc_key IS NOT DISTINCT FROM b.rsrc_key)
UNION ALL
SELECT l.proj_id, l.before_file, l.after_file, 'added', l.task_key, l.rsrc_key, NULL, l.row_ord, NULL, l.target_qty
FROM l WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.after_file = l.after_file AND b.task_key IS NOT DISTINCT FROM l.task_key AND b.rsrc_key IS NOT DISTINCT FROM l.rsrc_key)
UNION ALL
SELECT b.proj_id, b.before_file, b.after_file, 'both', b.task_key, b.rsrc_key, b.row_ord, l.row_ord, b.target_qty, l.target_qty
FROM b JOIN l ON l.after_file = b.after_file AND l.task_key IS NOT DISTINCT FROM b.task_key AND l.rsrc_key IS NOT DISTINCT FROM b.rsrc_key
