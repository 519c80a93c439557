-- Missing items and quantities from the latest earlier export that has them for the same assignment.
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
b AS (SELECT *, nullif(item_key, '') AS item FROM a),
fi AS (
  SELECT row_ord, max_by(agreed, place) AS found FROM (
    SELECT t.row_ord, (e.data_date, e.source_file) AS place,
      struct_pack(v := CASE WHEN min(e.item) = max(e.item) THEN min(e.item) END) AS agreed
    FROM b t JOIN b e ON e.proj_id = t.proj_id AND e.task_key = t.task_key AND e.rsrc_key = t.rsrc_key
      AND (e.data_date, e.source_file) < (t.data_date, t.source_file)
    WHERE t.item IS NULL AND e.item IS NOT NULL AND t.task_key <> '' AND t.rsrc_key <> ''
    GROUP BY t.row_ord, e.data_date, e.source_file) GROUP BY row_ord
),
fb AS (
  SELECT row_ord, max_by(agreed, place) AS found FROM (
    SELECT t.row_ord, (e.data_date, e.source_file) AS place,
      struct_pack(v := CASE WHEN min(e.budgeted) = max(e.budgeted) THEN min(e.budgeted) END) AS agreed
    FROM b t JOIN b e ON e.proj_id = t.proj_id AND e.task_key = t.task_key AND e.rsrc_key = t.rsrc_key
      AND (e.data_date, e.source_file) < (t.data_date, t.source_file)
    WHERE t.budgeted IS NULL AND e.budgeted IS NOT NULL AND t.task_key <> '' AND t.rsrc_key <> ''
    GROUP BY t.row_ord, e.data_date, e.source_file) GROUP BY row_ord
),
fa AS (
  SELECT row_ord, max_by(agreed, place) AS found FROM (
    SELECT t.row_ord, (e.data_date, e.source_file) AS place,
      struct_pack(v := CASE WHEN min(e.actual) = max(e.actual) THEN min(e.actual) END) AS agreed
    FROM b t JOIN b e ON e.proj_id = t.proj_id AND e.task_key = t.task_key AND e.rsrc_key = t.rsrc_key
      AND (e.data_date, e.source_file) < (t.data_date, t.source_file)
    WHERE t.actual IS NULL AND e.actual IS NOT NULL AND t.task_key <> '' AND t.rsrc_key <> ''
    GROUP BY t.row_ord, e.data_date, e.source_file) GROUP BY row_ord
),
fr AS (
  SELECT row_ord, max_by(agreed, place) AS found FROM (
    SELECT t.row_ord, (e.data_date, e.source_file) AS place,
      struct_pack(v := CASE WHEN min(e.remaining) = max(e.remaining) THEN min(e.remaining) END) AS agreed
    FROM b t JOIN b e ON e.proj_id = t.proj_id AND e.task_key = t.task_key AND e.rsrc_key = t.rsrc_key
      AND (e.data_date, e.source_file) < (t.data_date, t.source_file)
    WHERE t.remaining IS NULL AND e.remaining IS NOT NULL AND t.task_key <> '' AND t.rsrc_key <> ''
    GROUP BY t.row_ord, e.data_date, e.source_file) GROUP BY row_ord
)
SELECT b.row_ord, b.source_file, b.task_key AS task_id, b.rsrc_key AS rsrc_id,
  coalesce(b.item, fi.found.v, b.item_key) AS user_field_130, coalesce(b.budgeted, fb.found.v) AS target_qty,
  coalesce(b.actual, fa.found.v) AS act_qty, coalesce(b.remaining, fr.found.v) AS remain_qty,
  CAST((fi.found.v IS NOT NULL)::INT + (fb.found.v IS NOT NULL)::INT + (fa.found.v IS NOT NULL)::INT
    + (fr.found.v IS NOT NULL)::INT AS INT) AS filled
FROM b LEFT JOIN fi USING (row_ord) LEFT JOIN fb USING (row_ord) LEFT JOIN fa USING (row_ord) LEFT JOIN fr USING (row_ord)
