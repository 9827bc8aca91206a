-- Unused seats per year, building and season as written.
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
  SELECT batch_id, file_name, line_no, year, building, season, ue, uc, CAST(uc AS BIGINT) - ue AS unused FROM sec WHERE semester <> 'Unknown' AND location NOT IN ('Unknown', 'Arr Arr') AND year IS NOT NULL AND ue IS NOT NULL AND uc IS NOT NULL
)
SELECT year, building, season, CAST(sum(unused) AS BIGINT) AS unused_seats FROM rows GROUP BY year, building, season
