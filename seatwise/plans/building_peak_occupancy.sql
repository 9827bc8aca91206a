-- The most students in a building at any section start of the week, with the first such start.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH narrow AS (
  SELECT p[2] AS semester, p[3] AS location,
         p[4] AS days, regexp_extract(p[5], '^([0-9]{1,2}):([0-9]{2})-([0-9]{1,2}):([0-9]{2})$', ['h1', 'm1', 'h2', 'm2']) AS t,
         string_split(p[2], ' ')[1] AS season,
         CASE WHEN regexp_full_match(string_split(p[2], ' ')[2], '[0-9]+') THEN TRY_CAST(string_split(p[2], ' ')[2] AS INTEGER) END AS year,
         string_split(p[3], ' ')[1] AS building,
         CASE WHEN regexp_full_match(p[8], '[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS enrolled,
         CASE WHEN regexp_full_match(p[9], '[0-9]+') THEN TRY_CAST(p[9] AS INTEGER) END AS capacity
  FROM (SELECT string_split(line, ',') AS p FROM narrow_lines)
),
timed AS (
  SELECT *, TRY_CAST(t.h1 AS INTEGER) AS h1, TRY_CAST(t.m1 AS INTEGER) AS m1, TRY_CAST(t.h2 AS INTEGER) AS h2, TRY_CAST(t.m2 AS INTEGER) AS m2
  FROM narrow WHERE semester <> 'Unknown' AND location NOT IN ('Unknown', 'Arr Arr') AND year IS NOT NULL AND enrolled IS NOT NULL AND capacity IS NOT NULL
    AND regexp_full_match(days, '[MTWRFSU]+')
),
meetings AS (
  SELECT year, season, building, day, h1 * 60 + m1 AS begins, h2 * 60 + m2 AS ends, sum(enrolled) AS enrolled
  FROM timed, (SELECT unnest(range(7)) AS day)
  WHERE contains(days, substr('MTWRFSU', CAST(day AS INTEGER) + 1, 1)) AND h1 < 24 AND h2 < 24 AND m1 < 60 AND m2 < 60 AND h1 * 60 + m1 < h2 * 60 + m2
  GROUP BY ALL
),
starts AS (SELECT DISTINCT year, season, building, day, begins AS moment FROM meetings),
present AS (
  SELECT s.year, s.season, s.building, s.day, s.moment, CAST(sum(m.enrolled) AS BIGINT) AS present
  FROM starts s JOIN meetings m USING (year, season, building, day)
  WHERE m.begins <= s.moment AND s.moment < m.ends
  GROUP BY ALL
)
SELECT year, season, building, present AS peak_enrolled, substr('MTWRFSU', CAST(day AS INTEGER) + 1, 1) AS peak_day,
       printf('%02d:%02d', moment // 60, moment % 60) AS peak_time
FROM present
QUALIFY row_number() OVER (PARTITION BY year, season, building ORDER BY present DESC, day, moment) = 1
