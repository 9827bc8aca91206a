-- Each year's top building from saved per-building totals.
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
  SELECT CASE WHEN regexp_full_match(regexp_extract(key, '(?s)^([0-9]+)_(.*)$', 1), '[0-9]+') THEN TRY_CAST(regexp_extract(key, '(?s)^([0-9]+)_(.*)$', 1) AS INTEGER) END AS year,
         regexp_extract(key, '(?s)^([0-9]+)_(.*)$', 2) AS building,
         value
  FROM saved
  WHERE stage = 'year_building_unused' AND value IS NOT NULL AND regexp_matches(key, '(?s)^([0-9]+)_(.*)$')
),
totals AS (
  SELECT year, building, CAST(sum(value) AS BIGINT) AS value FROM keyed WHERE year IS NOT NULL GROUP BY year, building
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY value DESC, building ASC) AS rn FROM totals)
SELECT year, building, value AS unused_seats FROM ranked WHERE rn = 1
