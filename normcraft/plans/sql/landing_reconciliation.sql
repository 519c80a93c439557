-- Listed export files against the rows found for them.
WITH a AS (SELECT DISTINCT ON (row_ord) * FROM assignments),
r AS (SELECT source_file, count(*) AS rows, max(sheet_row) AS max_sheet_row,
        min(data_date) AS lo, max(data_date) AS hi FROM a GROUP BY source_file)
SELECT e.source_file, e.proj_id, coalesce(r.rows, 0) AS rows, r.max_sheet_row,
  CASE WHEN coalesce(r.rows, 0) > 0 THEN r.max_sheet_row - 1 - r.rows END AS gaps,
  CASE WHEN coalesce(r.rows, 0) > 0 THEN r.lo = e.data_date AND r.hi = e.data_date ELSE TRUE END AS date_matches,
  e.proj_id IN (SELECT proj_id FROM projects) AS project_known
FROM export_files e LEFT JOIN r ON r.source_file = e.source_file
