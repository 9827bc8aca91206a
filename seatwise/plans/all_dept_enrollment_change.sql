-- Enrollment change between consecutive years for every department.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH split AS (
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
tot AS (
  SELECT dept, year, CAST(sum(ue) AS BIGINT) AS enrolled FROM sec WHERE semester <> 'Unknown' AND year IS NOT NULL AND ue IS NOT NULL GROUP BY dept, year
)
SELECT a.dept, a.year AS year_from, b.year AS year_to, b.enrolled - a.enrolled AS delta
FROM tot a JOIN tot b ON a.dept = b.dept AND a.year = b.year - 1
