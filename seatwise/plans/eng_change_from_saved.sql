-- Enrollment change per department from saved yearly totals.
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
),
keyed AS (
  SELECT CASE WHEN regexp_full_match(regexp_extract(key, '(?s)^([0-9]+) (.*)$', 1), '[0-9]+') THEN TRY_CAST(regexp_extract(key, '(?s)^([0-9]+) (.*)$', 1) AS INTEGER) END AS year,
         regexp_extract(key, '(?s)^([0-9]+) (.*)$', 2) AS dept,
         value
  FROM saved
  WHERE stage = 'year_dept_enrollment' AND value IS NOT NULL AND regexp_matches(key, '(?s)^([0-9]+) (.*)$')
),
totals AS (
  SELECT year, dept, CAST(sum(value) AS BIGINT) AS value FROM keyed WHERE year IS NOT NULL GROUP BY year, dept
)
SELECT a.dept, a.year AS year_from, b.year AS year_to, b.value - a.value AS delta
FROM totals a JOIN totals b ON a.dept = b.dept AND a.year = b.year - 1
