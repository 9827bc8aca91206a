-- Enrollment change per course title between consecutive years.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH split AS (
  SELECT batch_id, file_name, line_no, line, string_split(line, ',') AS p FROM narrow_lines
),
raw AS (
  SELECT batch_id, file_name, line_no, line,
         p[2] AS semester, CAST(NULL AS VARCHAR) AS dept, p[3] AS location,
         p[7] AS course, p[8] AS enrolled_raw, p[9] AS capacity_raw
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
rows AS (
  SELECT course, year, season, se FROM sec WHERE year IS NOT NULL AND lower(building) NOT IN ('unknown', 'arr') AND se IS NOT NULL AND se >= 0
),
terms AS (
  SELECT course, year, season, CAST(sum(se) AS BIGINT) AS enrolled FROM rows GROUP BY course, year, season
),
tot AS (SELECT course, year, CAST(sum(enrolled) AS BIGINT) AS enrolled FROM terms GROUP BY course, year)
SELECT a.course, a.year AS year_from, b.year AS year_to, b.enrolled - a.enrolled AS delta
FROM tot a JOIN tot b ON a.course = b.course AND a.year = b.year - 1
