-- Both extracts side by side per year, season and building.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH wide AS (
  SELECT p[4] AS semester, p[6] AS location,
         string_split(p[4], ' ')[1] AS season,
         CASE WHEN regexp_full_match(string_split(p[4], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[4], ' ')[2] AS INTEGER) END AS year,
         string_split(p[6], ' ')[1] AS building,
         CASE WHEN regexp_full_match(p[10], '[0-9]+') THEN TRY_CAST(p[10] AS INTEGER) END AS enrolled,
         CASE WHEN regexp_full_match(p[11], '[0-9]+') THEN TRY_CAST(p[11] AS INTEGER) END AS capacity
  FROM (SELECT string_split(line, ',') AS p FROM wide_lines)
),
narrow AS (
  SELECT p[2] AS semester, p[3] AS location,
         string_split(p[2], ' ')[1] AS season,
         CASE WHEN regexp_full_match(string_split(p[2], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[2], ' ')[2] AS INTEGER) END AS year,
         string_split(p[3], ' ')[1] AS building,
         CASE WHEN regexp_full_match(p[8], '[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS enrolled,
         CASE WHEN regexp_full_match(p[9], '[0-9]+') THEN TRY_CAST(p[9] AS INTEGER) END AS capacity
  FROM (SELECT string_split(line, ',') AS p FROM narrow_lines)
),
w AS (
  SELECT year, season, building, count(*) AS n, CAST(sum(enrolled) AS BIGINT) AS e, CAST(sum(capacity) AS BIGINT) AS c FROM wide
  WHERE semester <> 'Unknown' AND location NOT IN ('Unknown', 'Arr Arr') AND year IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL
),
n AS (
  SELECT year, season, building, count(*) AS n, CAST(sum(enrolled) AS BIGINT) AS e, CAST(sum(capacity) AS BIGINT) AS c FROM narrow
  WHERE semester <> 'Unknown' AND location NOT IN ('Unknown', 'Arr Arr') AND year IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL
)
SELECT year, season, building,
       coalesce(w.n, 0) AS wide_sections, coalesce(n.n, 0) AS narrow_sections,
       coalesce(w.e, 0) AS wide_enrolled, coalesce(n.e, 0) AS narrow_enrolled,
       coalesce(w.c, 0) AS wide_capacity, coalesce(n.c, 0) AS narrow_capacity,
       coalesce(w.n = n.n AND w.e = n.e AND w.c = n.c, false) AS matches
FROM w FULL JOIN n USING (year, season, building)
