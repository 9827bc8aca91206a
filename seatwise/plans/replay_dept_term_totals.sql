-- Saved department season totals against a recomputation from the wide extract.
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
  SELECT regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 1) AS dept,
         regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 2) AS season,
         CASE WHEN regexp_full_match(regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 3), '[0-9]+') THEN TRY_CAST(regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 3) AS INTEGER) END AS year,
         value
  FROM saved
  WHERE stage = 'dept_term_unused' AND value IS NOT NULL AND regexp_matches(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$')
),
totals AS (
  SELECT dept, season, year, CAST(sum(value) AS BIGINT) AS value FROM keyed WHERE year IS NOT NULL GROUP BY dept, season, year
),
split AS (
  SELECT batch_id, file_name, line_no, line, string_split(line, ',') AS p FROM wide_lines
),
raw AS (
  SELECT batch_id, file_name, line_no, line,
         p[4] AS semester, p[5] AS dept, p[6] AS location,
         CAST(NULL AS VARCHAR) AS course, p[10] AS enrolled_raw, p[11] AS capacity_raw
  FROM split
),
sec AS (
  SELECT *,
         string_split(semester, ' ')[1] AS season,
         CASE WHEN regexp_full_match(string_split(semester, ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(semester, ' ')[2] AS INTEGER) END AS year,
         string_split(location, ' ')[1] AS building,
         CASE WHEN regexp_full_match(enrolled_raw, '[0-9]+') THEN TRY_CAST(enrolled_raw AS INTEGER) END AS ue, CASE WHEN regexp_full_match(capacity_raw, '[0-9]+') THEN TRY_CAST(capacity_raw AS INTEGER) END AS uc,
         CASE WHEN regexp_full_match(enrolled_raw, '[+-]?[0-9]+') THEN TRY_CAST(enrolled_raw AS INTEGER) END AS se, CASE WHEN regexp_full_match(capacity_raw, '[+-]?[0-9]+') THEN TRY_CAST(capacity_raw AS INTEGER) END AS sc
  FROM raw
),
rows AS (SELECT dept, year, season, CAST(sc AS BIGINT) - se AS unused FROM sec WHERE year IS NOT NULL AND lower(building) NOT IN ('unknown', 'arr') AND se IS NOT NULL AND sc IS NOT NULL),
terms AS (SELECT dept, year, season, CAST(sum(unused) AS BIGINT) AS recomputed FROM rows GROUP BY dept, year, season)
SELECT coalesce(s.dept, t.dept) AS dept, coalesce(s.year, t.year) AS year, coalesce(s.season, t.season) AS season,
       s.value AS saved, t.recomputed,
       coalesce(s.value = t.recomputed, false) AS matches
FROM totals s FULL OUTER JOIN terms t ON s.dept = t.dept AND s.year = t.year AND s.season = t.season
