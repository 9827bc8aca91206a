-- Enrollment by department, building and year with all subtotals.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH sections AS (
  SELECT p[5] AS dept, coalesce(string_split(p[6], ' ')[1], '') AS building,
         CASE WHEN regexp_full_match(string_split(p[4], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[4], ' ')[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(p[10], '[0-9]+') THEN TRY_CAST(p[10] AS INTEGER) END AS enrolled
  FROM (SELECT string_split(line, ',') AS p FROM wide_lines) WHERE p[4] <> 'Unknown'
)
SELECT dept, building, year, count(*) AS sections, CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM sections WHERE year IS NOT NULL AND enrolled IS NOT NULL
GROUP BY CUBE (dept, building, year)
