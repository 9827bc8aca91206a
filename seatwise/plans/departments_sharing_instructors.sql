-- Groups of departments that share instructors in a term, directly or through others.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH RECURSIVE newest AS (
  SELECT * FROM wide_lines QUALIFY rank() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, batch_id DESC) = 1
),
fields AS (
  SELECT string_split(max(line), ',') AS p FROM newest GROUP BY file_name, line_no
),
taught AS (
  SELECT DISTINCT TRY_CAST(string_split(p[4], ' ')[2] AS INTEGER) AS year, lower(string_split(p[4], ' ')[1]) AS season, p[9] AS instructor, p[5] AS dept
  FROM fields
  WHERE p[5] <> '' AND p[9] NOT IN ('', 'STAFF') AND regexp_full_match(string_split(p[4], ' ')[2], '[0-9]+') AND TRY_CAST(string_split(p[4], ' ')[2] AS INTEGER) IS NOT NULL
),
links AS (
  SELECT DISTINCT a.year, a.season, a.dept, b.dept AS other FROM taught a JOIN taught b USING (year, season, instructor)
),
reached AS (
  SELECT year, season, dept, other FROM links
  UNION
  SELECT r.year, r.season, r.dept, l.other FROM reached r JOIN links l ON r.year = l.year AND r.season = l.season AND r.other = l.dept
)
SELECT year, season, dept, min(other) AS group_dept, count(*) AS departments FROM reached GROUP BY year, season, dept
