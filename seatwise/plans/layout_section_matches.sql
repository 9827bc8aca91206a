-- Sections of the wide and the narrow extract that agree best with each other.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH lines AS (
  SELECT true AS wide, * FROM wide_lines UNION ALL SELECT false AS wide, * FROM narrow_lines
),
newest AS (
  SELECT * FROM lines QUALIFY rank() OVER (PARTITION BY wide, file_name ORDER BY loaded_at DESC, batch_id DESC) = 1
),
current AS (
  SELECT DISTINCT wide, line FROM (SELECT wide, max(line) AS line FROM newest GROUP BY wide, file_name, line_no)
),
fields AS (
  SELECT wide, line, p[2 - n] AS class_nbr, p[4 - 2 * n] AS semester, p[6 - 3 * n] AS location, p[7 - 3 * n] AS days, p[8 - 3 * n] AS times,
         p[9 - 3 * n] AS instructor, p[10 - 2 * n] AS enrolled, p[11 - 2 * n] AS capacity, p[5 + 2 * n] AS name
  FROM (SELECT *, string_split(line, ',') AS p, CASE WHEN wide THEN 0 ELSE 1 END AS n FROM current)
),
clocks AS (
  SELECT *, regexp_extract(times, '^([0-9]{1,2}):([0-9]{2})-([0-9]{1,2}):([0-9]{2})$', ['h1', 'm1', 'h2', 'm2']) AS t
  FROM fields
  WHERE capacity IS NOT NULL AND regexp_full_match(string_split(semester, ' ')[2], '[0-9]+') AND TRY_CAST(string_split(semester, ' ')[2] AS INTEGER) IS NOT NULL
    AND location <> '' AND lower(string_split(location, ' ')[1]) NOT IN ('unknown', 'arr') AND regexp_full_match(days, '[MTWRFSU]+')
),
sections AS (
  SELECT * FROM (SELECT *, TRY_CAST(t.h1 AS INTEGER) AS h1, TRY_CAST(t.m1 AS INTEGER) AS m1, TRY_CAST(t.h2 AS INTEGER) AS h2, TRY_CAST(t.m2 AS INTEGER) AS m2 FROM clocks)
  WHERE h1 < 24 AND h2 < 24 AND m1 < 60 AND m2 < 60 AND h1 * 60 + m1 < h2 * 60 + m2
),
candidates AS (
  SELECT w.line AS w, n.line AS n, w.class_nbr AS wide_class_nbr, n.class_nbr AS narrow_class_nbr, w.name AS dept, n.name AS course,
         CAST(w.instructor = n.instructor AS INTEGER) + CAST(w.enrolled = n.enrolled AS INTEGER) + CAST(w.capacity = n.capacity AS INTEGER) AS agreements
  FROM sections w JOIN sections n USING (semester, location, days, times) WHERE w.wide AND NOT n.wide
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY w ORDER BY agreements DESC) AS rank_w, rank() OVER (PARTITION BY n ORDER BY agreements DESC) AS rank_n,
         count(*) OVER (PARTITION BY w, agreements) AS ties_w, count(*) OVER (PARTITION BY n, agreements) AS ties_n
  FROM candidates
)
SELECT wide_class_nbr, narrow_class_nbr, dept, course, agreements FROM ranked
WHERE agreements >= 1 AND rank_w = 1 AND rank_n = 1 AND ties_w = 1 AND ties_n = 1
