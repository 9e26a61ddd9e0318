"""SQL restatements (DuckDB) of the jobs that look for patterns in log files.

As plain as possible, like those in ``sql``, and over the same views.
"""

from __future__ import annotations

from loglens.plans.sql import _FILE_EVENTS, _TOKENS, _UNIQUE_RECORDS, LIFECYCLE, _with

# Records with their message pattern: words that hold a digit are '#'.
_KINDS = r"""
kinds AS (
  SELECT source_file, line_no, ts, level, component,
         array_to_string(list_transform(
           string_split(rtrim(content, ' ' || chr(9) || chr(10) || chr(13)), ' '),
           lambda x: CASE WHEN regexp_matches(x, '[0-9]') THEN '#' ELSE x END), ' ') AS pattern
  FROM urecords)"""

# Started tasks of each file, with the first finish that is not before their start.
_TASKS = r"""
starts AS (
  SELECT application, source_file, stage, task, min(ts) AS start_time
  FROM fevents WHERE status = 'Running' GROUP BY ALL),
ended AS (
  SELECT s.application, s.source_file, s.stage, s.task, s.start_time, min(f.ts) AS end_time
  FROM starts s LEFT JOIN fevents f
    ON f.source_file = s.source_file AND f.stage = s.stage AND f.task = s.task
   AND f.status = 'Finished' AND f.ts >= s.start_time
  GROUP BY ALL),
tasks AS (SELECT *, date_diff('second', start_time, end_time)::DOUBLE AS duration FROM ended)"""

UNUSUAL_SEQUENCES = _with(_TOKENS, _UNIQUE_RECORDS, _KINDS) + r"""
, steps AS (
  SELECT source_file, line_no, (component, pattern) AS kind,
         lag((component, pattern)) OVER w AS previous, row_number() OVER w AS n
  FROM kinds WINDOW w AS (PARTITION BY source_file ORDER BY line_no)),
moves AS (
  SELECT source_file, line_no, (n - 2) // 100 + 1 AS block,
         count(*) OVER (PARTITION BY previous, kind) / count(*) OVER (PARTITION BY previous) AS p
  FROM steps WHERE n > 1)
SELECT source_file, block, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       count(*) AS transitions, avg(-ln(p)) AS score, first(line_no ORDER BY p, line_no) AS rarest_line_no
FROM moves GROUP BY source_file, block"""

FAILURE_PRECURSORS = _with(_TOKENS, _UNIQUE_RECORDS, _KINDS) + r"""
, failures AS (SELECT DISTINCT source_file, ts FROM kinds WHERE level = 'ERROR'),
marked AS (
  SELECT component, pattern, EXISTS (
    SELECT 1 FROM failures f WHERE f.source_file = k.source_file
       AND f.ts > k.ts AND f.ts <= k.ts + INTERVAL 60 SECOND) AS ahead
  FROM kinds k)
SELECT component, pattern, count(*) AS lines, count(*) FILTER (ahead) AS forerunners,
       (count(*) FILTER (ahead) / (SELECT count(*) FROM marked WHERE ahead))
         / (count(*) / (SELECT count(*) FROM marked)) AS lift
FROM marked GROUP BY component, pattern HAVING count(*) FILTER (ahead) > 0"""

ERROR_INCIDENTS = _with(_TOKENS, _UNIQUE_RECORDS) + r"""
, problems AS (
  SELECT source_file, ts, ts - lag(ts) OVER (PARTITION BY source_file ORDER BY ts) < INTERVAL 60 SECOND AS goes_on
  FROM urecords WHERE level IN ('WARN', 'ERROR')),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
    PARTITION BY source_file ORDER BY ts, goes_on NULLS FIRST ROWS UNBOUNDED PRECEDING) AS burst FROM problems),
bursts AS (
  SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application, source_file,
         min(ts) AS s, max(ts) AS e, count(*) AS n
  FROM numbered GROUP BY source_file, burst HAVING count(*) >= 3),
marked AS (
  SELECT *, s <= max(e) OVER (PARTITION BY application ORDER BY s, source_file
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS joins FROM bursts),
grouped AS (
  SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (
    PARTITION BY application ORDER BY s, source_file ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT application, min(s) AS incident_start, max(e) AS incident_end, count(*) AS bursts,
       count(DISTINCT source_file) AS files, sum(n)::BIGINT AS problem_lines, first(source_file ORDER BY s, source_file) AS first_file
FROM grouped GROUP BY application, incident"""

SURVIVAL_CURVES = _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _TASKS) + r"""
, seen AS (
  SELECT t.application, t.stage, t.duration,
         coalesce(t.duration, date_diff('second', t.start_time, l.last)) AS seconds
  FROM tasks t JOIN (SELECT source_file, max(ts) AS last FROM urecords GROUP BY 1) l USING (source_file)),
steps AS (
  SELECT application, stage, duration, count(*) AS finished,
         (SELECT count(*) FROM seen b WHERE b.application = a.application AND b.stage = a.stage
             AND b.seconds >= a.duration) AS at_risk
  FROM seen a WHERE duration IS NOT NULL GROUP BY application, stage, duration)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY application, stage ORDER BY duration) AS survival
FROM steps"""

STRAGGLER_COST = r"""
WITH timed AS (
  SELECT * FROM (""" + LIFECYCLE + r""") WHERE elapsed IS NOT NULL AND first_running >= TIMESTAMP '2000-01-01'),
ranked AS (
  SELECT *, count(*) OVER s AS n, min(first_running) OVER s AS stage_start,
         row_number() OVER (PARTITION BY application, stage ORDER BY first_finished) AS r,
         row_number() OVER (PARTITION BY application, stage ORDER BY first_finished DESC, elapsed DESC, task) AS from_last
  FROM timed WINDOW s AS (PARTITION BY application, stage)),
stages AS (
  SELECT l.application, l.stage, l.n AS tasks, l.stage_start, l.first_finished AS stage_end,
         m.first_finished AS mostly_done, l.task AS last_task,
         date_diff('second', l.stage_start, l.first_running)::DOUBLE AS last_task_wait, l.elapsed AS last_task_elapsed
  FROM ranked l JOIN ranked m USING (application, stage)
  WHERE l.from_last = 1 AND m.r = (9 * m.n + 9) // 10)
SELECT *, date_diff('second', mostly_done, stage_end)::DOUBLE AS tail_seconds,
       CASE WHEN stage_end = stage_start THEN 0
            ELSE date_diff('second', mostly_done, stage_end) / date_diff('second', stage_start, stage_end) END AS tail_share
FROM stages"""

SLOW_TASK_TRAITS = _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _TASKS) + r"""
, traits AS (
  SELECT application, source_file, stage, split_part(task, '.', 2) AS attempt,
         CAST(hour(start_time) AS INT) AS hour, duration <> 0 AS slow
  FROM tasks WHERE duration IS NOT NULL),
combinations AS (
  SELECT application, source_file, stage, attempt, hour, count(*) AS runs, count(*) FILTER (slow) AS slow_runs,
         (application IS NOT NULL)::INT + (source_file IS NOT NULL)::INT + (stage IS NOT NULL)::INT
           + (attempt IS NOT NULL)::INT + (hour IS NOT NULL)::INT AS n
  FROM traits GROUP BY CUBE (application, source_file, stage, attempt, hour)),
total AS (SELECT runs AS all_runs, slow_runs AS all_slow FROM combinations WHERE n = 0)
SELECT application, source_file, stage, attempt, hour, runs, slow_runs,
       (slow_runs / runs) / (all_slow / all_runs) AS lift
FROM combinations c, total
WHERE n > 0 AND slow_runs > 0 AND 100 * slow_runs >= all_slow AND slow_runs * all_runs > runs * all_slow
  AND NOT EXISTS (
    SELECT 1 FROM combinations w
    WHERE w.runs = c.runs AND w.n = c.n - 1 AND w.n > 0
      AND (w.application IS NULL OR w.application = c.application)
      AND (w.source_file IS NULL OR w.source_file = c.source_file)
      AND (w.stage IS NULL OR w.stage = c.stage)
      AND (w.attempt IS NULL OR w.attempt = c.attempt)
      AND (w.hour IS NULL OR w.hour = c.hour))"""

# What executors logged in each ten minutes; the score has no restatement.
EXECUTOR_PERIODS = _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _KINDS) + r"""
SELECT k.source_file, time_bucket(INTERVAL 10 MINUTE, k.ts, TIMESTAMP '1970-01-01') AS period_start,
       count(*) AS lines, count(DISTINCT (k.component, k.pattern)) AS kinds,
       count(*) FILTER (k.level IN ('WARN', 'ERROR')) AS problems,
       count(*) FILTER (e.status = 'Running') AS started, count(*) FILTER (e.status = 'Finished') AS finished
FROM kinds k LEFT JOIN fevents e ON e.source_file = k.source_file AND e.line_no = k.line_no
GROUP BY 1, 2"""

PATTERN_QUERIES = {
    "unusual_log_sequences": UNUSUAL_SEQUENCES,
    "failure_precursors": FAILURE_PRECURSORS,
    "error_incidents": ERROR_INCIDENTS,
    "task_survival_curves": SURVIVAL_CURVES,
    "stage_straggler_cost": STRAGGLER_COST,
    "slow_task_commonalities": SLOW_TASK_TRAITS,
}
