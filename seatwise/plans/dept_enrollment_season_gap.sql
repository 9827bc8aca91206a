-- Spring minus Fall enrollment per department and year.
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
rows AS (
  SELECT dept, year, season, se, CAST(sc AS BIGINT) - se AS unused FROM sec WHERE year IS NOT NULL AND lower(building) NOT IN ('unknown', 'arr') AND se IS NOT NULL AND sc IS NOT NULL
),
terms AS (
  SELECT dept, year, season, CAST(sum(unused) AS BIGINT) AS unused_seats, CAST(sum(se) AS BIGINT) AS enrolled FROM rows GROUP BY dept, year, season
)
SELECT dept, year,
       CAST(sum(CASE WHEN lower(season) = 'spring' THEN enrolled ELSE 0 END)
          - sum(CASE WHEN lower(season) = 'fall' THEN enrolled ELSE 0 END) AS BIGINT) AS delta
FROM terms
GROUP BY dept, year
HAVING count(*) >= 2
