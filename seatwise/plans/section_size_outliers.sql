-- Sections whose enrollment is more than five median deviations from their course's median.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH newest AS (
  SELECT * FROM narrow_lines QUALIFY rank() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, batch_id DESC) = 1
),
current AS (
  SELECT DISTINCT line FROM (SELECT max(line) AS line FROM newest GROUP BY file_name, line_no)
),
sections AS (
  SELECT p[1] AS class_nbr, p[7] AS course, string_split(p[2], ' ')[1] AS season, string_split(p[3], ' ')[1] AS building,
         CASE WHEN regexp_full_match(string_split(p[2], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[2], ' ')[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS enrolled
  FROM (SELECT string_split(line, ',') AS p FROM current)
),
kept AS (
  SELECT *, median(enrolled) OVER (PARTITION BY course) AS median_enrolled
  FROM sections WHERE year IS NOT NULL AND enrolled >= 0 AND lower(building) NOT IN ('unknown', 'arr')
),
spread AS (
  SELECT *, median(abs(enrolled - median_enrolled)) OVER (PARTITION BY course) AS deviation FROM kept
)
SELECT class_nbr, course, year, season, enrolled, median_enrolled, deviation FROM spread WHERE abs(enrolled - median_enrolled) > 5 * deviation
