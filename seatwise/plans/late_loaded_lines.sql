-- Per layout and semester year, lines loaded (UTC) in a later calendar year and the largest lag.
-- DuckDB SQL over the extract tables registered as views under their names.
SELECT 'wide' AS layout, year, count(*) AS lines,
       count(*) FILTER (WHERE load_year > year) AS late_lines,
       CAST(greatest(max(load_year - year), 0) AS INTEGER) AS max_lag_years
FROM (
  SELECT year(timezone('UTC', loaded_at)) AS load_year,
         CASE WHEN regexp_full_match(string_split(string_split(line, ',')[4], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(string_split(line, ',')[4], ' ')[2] AS INTEGER) END AS year
  FROM wide_lines
)
WHERE year IS NOT NULL
GROUP BY year
UNION ALL
SELECT 'narrow' AS layout, year, count(*) AS lines,
       count(*) FILTER (WHERE load_year > year) AS late_lines,
       CAST(greatest(max(load_year - year), 0) AS INTEGER) AS max_lag_years
FROM (
  SELECT year(timezone('UTC', loaded_at)) AS load_year,
         CASE WHEN regexp_full_match(string_split(string_split(line, ',')[2], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(string_split(line, ',')[2], ' ')[2] AS INTEGER) END AS year
  FROM narrow_lines
)
WHERE year IS NOT NULL
GROUP BY year
