-- Rows per export loaded more than seven days after the data date.
WITH a AS (SELECT DISTINCT ON (row_ord) * FROM assignments)
SELECT source_file, any_value(proj_id) AS proj_id, min(data_date) AS data_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(data_date) > 604800000000) AS late_rows,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM a GROUP BY source_file
