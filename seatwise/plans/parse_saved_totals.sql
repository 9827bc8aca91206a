-- Saved stage lines that parse as key<TAB>integer.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH parsed AS (
  SELECT run_id, stage, out_file, line_no, line,
         strpos(line, chr(9)) AS tab
  FROM stage_lines
),
saved AS (
  SELECT run_id, stage, out_file, line_no, line,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS key,
         CASE WHEN tab > 0 THEN CASE WHEN regexp_full_match(substr(line, tab + 1), '[+-]?[0-9]+') THEN TRY_CAST(substr(line, tab + 1) AS BIGINT) END END AS value
  FROM parsed
)
SELECT run_id, stage, out_file, line_no, key, value FROM saved WHERE value IS NOT NULL
