-- Instructors with two overlapping meetings in different rooms of one term.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH newest AS (
  SELECT * FROM wide_lines QUALIFY rank() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, batch_id DESC) = 1
),
fields AS (
  SELECT string_split(max(line), ',') AS p FROM newest GROUP BY file_name, line_no
),
sections AS (
  SELECT DISTINCT p[9] AS instructor, p[2] AS class_nbr, p[6] AS location, p[7] AS days, lower(string_split(p[4], ' ')[1]) AS season,
         CASE WHEN regexp_full_match(string_split(p[4], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[4], ' ')[2] AS INTEGER) END AS year,
         regexp_extract(p[8], '^([0-9]{1,2}):([0-9]{2})-([0-9]{1,2}):([0-9]{2})$', ['h1', 'm1', 'h2', 'm2']) AS t
  FROM fields
  WHERE p[9] NOT IN ('', 'STAFF') AND p[6] <> '' AND lower(string_split(p[6], ' ')[1]) NOT IN ('unknown', 'arr') AND regexp_full_match(p[7], '[MTWRFSU]+')
),
clocks AS (
  SELECT *, TRY_CAST(t.h1 AS INTEGER) AS h1, TRY_CAST(t.m1 AS INTEGER) AS m1, TRY_CAST(t.h2 AS INTEGER) AS h2, TRY_CAST(t.m2 AS INTEGER) AS m2
  FROM sections WHERE year IS NOT NULL
),
meetings AS (
  SELECT instructor, year, season, class_nbr, location, days, h1 * 60 + m1 AS begins, h2 * 60 + m2 AS ends
  FROM clocks WHERE h1 < 24 AND h2 < 24 AND m1 < 60 AND m2 < 60 AND h1 * 60 + m1 < h2 * 60 + m2
),
pairs AS (
  SELECT a.instructor, a.year, a.season, a.class_nbr AS class_nbr_1, a.location AS location_1, b.class_nbr AS class_nbr_2, b.location AS location_2,
         array_to_string(list_filter(string_split('MTWRFSU', ''), lambda d: contains(a.days, d) AND contains(b.days, d)), '') AS days,
         greatest(a.begins, b.begins) AS begins, least(a.ends, b.ends) AS ends
  FROM meetings a JOIN meetings b USING (instructor, year, season)
  WHERE a.location <> b.location AND (a.class_nbr, a.location) < (b.class_nbr, b.location) AND a.begins < b.ends AND b.begins < a.ends
)
SELECT DISTINCT * EXCLUDE (begins, ends), printf('%02d:%02d', begins // 60, begins % 60) AS start_time, printf('%02d:%02d', ends // 60, ends % 60) AS end_time
FROM pairs WHERE days <> ''
