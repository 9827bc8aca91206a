-- Spring minus Fall enrollment from saved course season totals.
-- DuckDB SQL over the extract tables registered as views under their names.
WITH parsed AS (
  SELECT run_id, stage, out_file, line_no, line,
         strpos(line, chr(9)) AS tab
  FROM stage_lines
),
saved AS (
  SELECT run_id, stage, out_file, line_no, line,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS key,
         CASE WHEN tab > 0 THEN CASE WHEN regexp_full_match(substr(line, tab + 1), '[+-]?[0-9]+') THEN TRY_CAST(substr(line, tab + 1) AS BIGINT) END END AS value
  FROM parsed
),
keyed AS (
  SELECT regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 1) AS course,
         regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 2) AS season,
         CASE WHEN regexp_full_match(regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 3), '[0-9]+') THEN TRY_CAST(regexp_extract(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$', 3) AS INTEGER) END AS year,
         value
  FROM saved
  WHERE stage = 'course_term_enrollment' AND value IS NOT NULL AND regexp_matches(key, '(?s)^(.*)_([^_ ]+) ([0-9]+)$')
),
totals AS (
  SELECT course, season, year, CAST(sum(value) AS BIGINT) AS value FROM keyed WHERE year IS NOT NULL GROUP BY course, season, year
)
SELECT course, year,
       CAST(sum(CASE WHEN lower(season) = 'spring' THEN value ELSE 0 END)
          - sum(CASE WHEN lower(season) = 'fall' THEN value ELSE 0 END) AS BIGINT) AS delta
FROM totals
GROUP BY course, year
HAVING count(*) >= 2
