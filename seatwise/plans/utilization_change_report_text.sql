-- The utilization change report as '{y}-{y+1}<TAB>delta' lines.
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
  SELECT year, ue, uc, (CAST(ue AS BIGINT) // uc) * 100 AS utilization FROM sec WHERE semester <> 'Unknown' AND year IS NOT NULL AND ue IS NOT NULL AND uc IS NOT NULL AND uc <> 0
),
tot AS (SELECT year, CAST(sum(utilization) AS BIGINT) AS utilization FROM rows GROUP BY year),
result AS (
SELECT a.year AS year_from, b.year AS year_to, b.utilization - a.utilization AS delta
FROM tot a JOIN tot b ON a.year = b.year - 1
)
SELECT line FROM (
  SELECT CAST(year_from AS VARCHAR) || '-' || CAST(year_to AS VARCHAR) AS key, CAST(year_from AS VARCHAR) || '-' || CAST(year_to AS VARCHAR) || chr(9) || CAST(delta AS VARCHAR) AS line FROM result
) ORDER BY key
