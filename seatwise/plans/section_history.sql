-- Every version of each extract line over the deliveries of its file.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH lines AS (
  SELECT 'wide' AS layout, * FROM wide_lines UNION ALL SELECT 'narrow' AS layout, * FROM narrow_lines
),
texts AS (
  SELECT layout, file_name, line_no, loaded_at, batch_id, max(line) AS line FROM lines GROUP BY ALL
),
deliveries AS (
  SELECT *, row_number() OVER w AS delivery, lead(loaded_at) OVER w AS replaced_at
  FROM (SELECT DISTINCT layout, file_name, loaded_at, batch_id FROM lines)
  WINDOW w AS (PARTITION BY layout, file_name ORDER BY loaded_at, batch_id)
),
islands AS (
  SELECT *, delivery - row_number() OVER (PARTITION BY layout, file_name, line_no, line ORDER BY delivery) AS island
  FROM texts JOIN deliveries USING (layout, file_name, loaded_at, batch_id)
)
SELECT layout, file_name, line_no, arg_min(batch_id, delivery) AS batch_id, CAST(arg_min(loaded_at, delivery) AS TIMESTAMP) AS valid_from,
       CAST(nullif(arg_max(coalesce(replaced_at, TIMESTAMP '9999-01-01'), delivery), TIMESTAMP '9999-01-01') AS TIMESTAMP) AS valid_to, line
FROM islands
GROUP BY layout, file_name, line_no, line, island
