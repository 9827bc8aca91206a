-- Course titles that make up at least 1% of a year's sections.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH sections AS (
  SELECT p[7] AS course, string_split(p[3], ' ')[1] AS building,
         CASE WHEN regexp_full_match(string_split(p[2], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[2], ' ')[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS enrolled
  FROM (SELECT string_split(line, ',') AS p FROM narrow_lines)
),
counts AS (
  SELECT year, course, count(*) AS sections FROM sections
  WHERE year IS NOT NULL AND enrolled >= 0 AND lower(building) NOT IN ('unknown', 'arr') GROUP BY year, course
)
SELECT year, course, sections FROM counts QUALIFY 100 * sections >= sum(sections) OVER (PARTITION BY year)
