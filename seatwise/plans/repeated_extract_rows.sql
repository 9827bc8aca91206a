-- File lines present in two or more rows, per layout.
-- DuckDB SQL over the extract tables registered as views under their names.
SELECT layout, file_name, line_no, line, count(*) AS copies
FROM (
  SELECT 'wide' AS layout, file_name, line_no, line FROM wide_lines
  UNION ALL
  SELECT 'narrow' AS layout, file_name, line_no, line FROM narrow_lines
)
GROUP BY layout, file_name, line_no, line
HAVING count(*) >= 2
