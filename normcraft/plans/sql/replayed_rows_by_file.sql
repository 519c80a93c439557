-- Rows delivered more than once per export file.
WITH c AS (SELECT source_file, row_ord, count(*) AS n FROM assignments GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS stored_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n >= 2) AS replayed_rows, (sum(n) - count(*))::BIGINT AS extra_copies
FROM c GROUP BY source_file
