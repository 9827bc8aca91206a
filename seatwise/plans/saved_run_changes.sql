-- Totals that differ between a stage's run and the run before it.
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
totals AS (SELECT stage, run_id, key, CAST(sum(value) AS BIGINT) AS total FROM saved WHERE value IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT stage, run_id, lag(run_id) OVER (PARTITION BY stage ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT stage, run_id FROM totals)
),
keys AS (
  SELECT stage, r.run_id, key, previous_run_id FROM runs r JOIN totals t USING (stage) WHERE t.run_id IN (r.run_id, r.previous_run_id) GROUP BY ALL
)
SELECT k.stage, k.run_id, k.key, k.previous_run_id, p.total AS previous_total, c.total AS current_total
FROM keys k
LEFT JOIN totals p ON p.stage = k.stage AND p.run_id = k.previous_run_id AND p.key = k.key
LEFT JOIN totals c ON c.stage = k.stage AND c.run_id = k.run_id AND c.key = k.key
WHERE p.total IS DISTINCT FROM c.total
