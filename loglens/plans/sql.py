"""SQL restatements of the jobs, for checking them on another engine (DuckDB dialect).

Each statement computes what the job of the same name returns, over views
named after the tables (``log_lines``, ``log_messages``, ``task_batches``,
``labelled_tasks``), with the session time zone set to UTC. They are written
as plainly as possible -- correlated subqueries and whole-table windows are
fine here -- because their only job is to state the expected answer.
Approximate and model-based jobs have no restatement.
"""

from __future__ import annotations

# Raw lines split into the first four space-separated tokens and the rest.
_TOKENS = r"""
lines AS (
  SELECT source_file, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM log_lines),
tok AS (
  SELECT *,
         length(v) - length(replace(v, ' ', '')) AS spaces,
         regexp_extract(v, '^([^ ]*)', 1) AS t1,
         regexp_extract(v, '^[^ ]* ([^ ]*)', 1) AS t2,
         regexp_extract(v, '^[^ ]* [^ ]* ([^ ]*)', 1) AS t3,
         regexp_extract(v, '^[^ ]* [^ ]* [^ ]* ([^ ]*)', 1) AS t4,
         regexp_extract(v, '(?s)^[^ ]* [^ ]* [^ ]* [^ ]* (.*)$', 1) AS rest
  FROM lines),
dated AS (
  SELECT *,
         CASE WHEN spaces >= 3
               AND regexp_full_match(t1, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}')
               AND regexp_full_match(t2, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
               AND CAST(split_part(t2, ':', 3) AS INT) < 60
              THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
                     CASE WHEN CAST(split_part(t1, '/', 1) AS INT) >= 69
                          THEN 1900 + CAST(split_part(t1, '/', 1) AS INT)
                          ELSE 2000 + CAST(split_part(t1, '/', 1) AS INT) END,
                     CAST(split_part(t1, '/', 2) AS INT), CAST(split_part(t1, '/', 3) AS INT),
                     CAST(split_part(t2, ':', 1) AS INT), CAST(split_part(t2, ':', 2) AS INT),
                     CAST(split_part(t2, ':', 3) AS INT)), '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM tok),
records AS (
  SELECT source_file, line_no, ts, t3 AS level,
         left(t4, greatest(length(t4) - 1, 0)) AS component, rest AS content
  FROM dated WHERE ts IS NOT NULL)"""

# The same records with repeated (source_file, line_no) rows counted once.
_UNIQUE_RECORDS = r"""
urecords AS (SELECT DISTINCT * FROM records)"""

# Strict task events of parsed log-file records, with the application folder.
_FILE_EVENTS = r"""
fevents AS (
  SELECT source_file, line_no,
         regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application,
         regexp_extract(content, 'in stage ([0-9]+\.[0-9]+)', 1) AS stage,
         regexp_extract(content, 'task ([0-9]+\.[0-9]+)', 1) AS task,
         CASE WHEN contains(content, 'Running task') THEN 'Running' ELSE 'Finished' END AS status,
         ts
  FROM urecords
  WHERE (contains(content, 'Running task') OR contains(content, 'Finished task'))
    AND regexp_extract(content, 'in stage ([0-9]+\.[0-9]+)', 1) <> ''
    AND regexp_extract(content, 'task ([0-9]+\.[0-9]+)', 1) <> '')"""

# Decoded messages: five string fields, NULL unless the value is a JSON object.
_DECODED = r"""
raw AS (
  SELECT partition, "offset", key, value, "timestamp", decode(value) AS v FROM log_messages),
obj AS (
  SELECT *, json_type(CASE WHEN json_valid(v) THEN v ELSE '0' END) = 'OBJECT' AS ok FROM raw),
dec AS (
  SELECT partition, "offset", key, value, "timestamp", ok,
         json_extract_string(CASE WHEN ok THEN v ELSE '{}' END, '$.LineId') AS line_id,
         json_extract_string(CASE WHEN ok THEN v ELSE '{}' END, '$.DateTime') AS date_time,
         json_extract_string(CASE WHEN ok THEN v ELSE '{}' END, '$.Level') AS level,
         json_extract_string(CASE WHEN ok THEN v ELSE '{}' END, '$.Component') AS component,
         json_extract_string(CASE WHEN ok THEN v ELSE '{}' END, '$.Content') AS content
  FROM obj),
decoded AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(date_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}( ?UTC|Z)')
              THEN try_strptime(left(replace(date_time, 'T', ' '), 19), '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM dec)"""

_EVENTS = r"""
events AS (
  SELECT partition, "offset", "timestamp",
         regexp_extract(content, 'in stage ([0-9]+\.[0-9]+)', 1) AS stage,
         regexp_extract(content, 'task ([0-9]+\.[0-9]+)', 1) AS task,
         CASE WHEN contains(content, 'Running task') THEN 'Running' ELSE 'Finished' END AS status,
         ts
  FROM decoded
  WHERE (contains(content, 'Running task') OR contains(content, 'Finished task'))
    AND regexp_extract(content, 'in stage ([0-9]+\.[0-9]+)', 1) <> ''
    AND regexp_extract(content, 'task ([0-9]+\.[0-9]+)', 1) <> '')"""

_MENTIONS = r"""
mentions AS (
  SELECT partition, "offset",
         regexp_extract(content, 'in stage ([0-9.]+)', 1) AS stage,
         regexp_extract(content, 'task ([0-9.]+)', 1) AS task,
         ts,
         make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start
  FROM decoded
  WHERE ts IS NOT NULL
    AND regexp_extract(content, 'in stage ([0-9.]+)', 1) <> ''
    AND regexp_extract(content, 'task ([0-9.]+)', 1) <> '')"""

_DURATIONS = r"""
wgroups AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS window_start,
         stage, task, list(ts ORDER BY ts) AS timestamps
  FROM events WHERE ts IS NOT NULL GROUP BY ALL),
durations AS (
  SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, stage, task, timestamps,
         timestamps[1] AS start_time, timestamps[2] AS end_time,
         (epoch_us(timestamps[2]) - epoch_us(timestamps[1])) / 1e6 AS duration,
         (epoch_us(timestamps[2]) - epoch_us(timestamps[1])) <> 0 AS outlier
  FROM wgroups)"""

_APP_DURATIONS = r"""
agroups AS (
  SELECT application,
         make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS window_start,
         stage, task, list(ts ORDER BY ts) AS timestamps
  FROM fevents WHERE ts IS NOT NULL GROUP BY ALL),
adurations AS (
  SELECT application, window_start, stage, task, timestamps,
         timestamps[1] AS start_time, timestamps[2] AS end_time,
         (epoch_us(timestamps[2]) - epoch_us(timestamps[1])) / 1e6 AS duration,
         (epoch_us(timestamps[2]) - epoch_us(timestamps[1])) <> 0 AS outlier
  FROM agroups)"""

_SKEW = r"""
mstats AS (
  SELECT stage, task, window_start, count(*) AS n,
         sum(CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)) AS s,
         sum(CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)
             * CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)) AS q,
         avg(epoch(ts)) AS mean_ts, stddev_samp(epoch(ts)) AS stddev_ts
  FROM mentions GROUP BY ALL),
verdicts AS (
  SELECT m.stage, m.task, m.window_start, m.window_start + INTERVAL 10 SECOND AS window_end,
         epoch(m.ts) AS ts_epoch, s.mean_ts, s.stddev_ts,
         CASE WHEN s.n > 1 THEN
           (s.n * CAST(epoch_us(m.ts) - epoch_us(m.window_start) AS HUGEINT) - s.s)
             * (s.n * CAST(epoch_us(m.ts) - epoch_us(m.window_start) AS HUGEINT) - s.s) * (s.n - 1)
           > s.n * (s.n * s.q - s.s * s.s) END AS outlier
  FROM mentions m JOIN mstats s USING (stage, task, window_start))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


PARSED_RECORDS = _with(_TOKENS) + "SELECT * FROM records"

REJECTED_LINES = (
    _with(_TOKENS)
    + """SELECT source_file, line_no, value,
       CASE WHEN spaces < 3 THEN 'short' ELSE 'bad_time' END AS reason
FROM dated WHERE ts IS NULL"""
)

SCANNED_LINES = r"""SELECT source_file, line_no, value FROM log_lines
WHERE regexp_full_match(source_file, '/logs/[^/]+/[^/]+\.log')"""

NUMBERED_RECORDS = (
    _with(_TOKENS)
    + """SELECT row_number() OVER (ORDER BY source_file, line_no) AS line_id, * FROM records"""
)

SCANNED_RECORDS = (
    _with(_TOKENS)
    + r"""SELECT source_file, ts, level, component, content FROM records
WHERE regexp_full_match(source_file, '/logs/[^/]+/[^/]+\.log')"""
)

DECODED_MESSAGES = (
    _with(_DECODED)
    + """SELECT partition, "offset", line_id, date_time, level, component, content, ts FROM decoded"""
)

QUARANTINED_MESSAGES = (
    _with(_DECODED)
    + """SELECT partition, "offset", decode(key) AS key_text, decode(value) AS value_text,
       CASE WHEN NOT ok THEN 'bad_json'
            WHEN line_id IS NULL OR date_time IS NULL OR level IS NULL OR component IS NULL
                 OR content IS NULL THEN 'missing_field'
            ELSE 'bad_time' END AS reason
FROM decoded
WHERE NOT ok OR line_id IS NULL OR date_time IS NULL OR level IS NULL OR component IS NULL
      OR content IS NULL OR ts IS NULL"""
)

MESSAGE_TEXT = """SELECT partition, "offset", decode(key) AS key_text, decode(value) AS value_text
FROM log_messages"""

LATENESS_BY_HOUR = (
    _with(_DECODED)
    + """SELECT date_trunc('hour', ts) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(ts) > 60000000) AS late_messages,
       max((epoch_us("timestamp") - epoch_us(ts)) / 1e6) AS max_lag_seconds
FROM decoded WHERE ts IS NOT NULL GROUP BY 1"""
)

PARTITION_SUMMARY = """SELECT partition, count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM log_messages GROUP BY partition"""

REPEATED_MESSAGES = """SELECT decode(key) AS key_text, decode(value) AS value_text, count(*) AS copies,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM log_messages WHERE key IS NOT NULL GROUP BY key, value HAVING count(*) > 1"""

FIRST_COPIES = """SELECT partition, "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", partition, "offset") AS rn
  FROM log_messages WHERE key IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT partition, "offset", key, value, "timestamp" FROM log_messages WHERE key IS NULL"""

SLIDING_ERROR_RATE = (
    _with(_DECODED)
    + """SELECT w AS window_start, w + INTERVAL 60 SECOND AS window_end, component,
       count(*) AS records, count(*) FILTER (WHERE level IN ('WARN', 'ERROR')) AS warn_error
FROM (SELECT *, make_timestamp((CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) - k) * 10000000) AS w
      FROM decoded, range(0, 6) r(k) WHERE ts IS NOT NULL)
GROUP BY w, component"""
)

TASK_EVENTS = _with(_DECODED, _EVENTS) + """SELECT partition, "offset", stage, task, status, ts FROM events"""

TASK_MENTIONS = (
    _with(_DECODED, _MENTIONS)
    + """SELECT *, window_start + INTERVAL 10 SECOND AS window_end FROM mentions"""
)

MENTION_TIME_STATS = (
    _with(_DECODED, _MENTIONS)
    + """SELECT stage, task, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       list(epoch(ts) ORDER BY ts) AS timestamps, count(*) AS mentions,
       avg(epoch(ts)) AS mean_ts, stddev_samp(epoch(ts)) AS stddev_ts
FROM mentions GROUP BY stage, task, window_start"""
)

SKEW_VERDICTS = _with(_DECODED, _MENTIONS, _SKEW) + "SELECT * FROM verdicts"

SKEW_OUTLIERS = _with(_DECODED, _MENTIONS, _SKEW) + "SELECT * FROM verdicts WHERE outlier"

WINDOWED_DURATIONS = _with(_DECODED, _EVENTS, _DURATIONS) + "SELECT * FROM durations"

RULE_OUTLIERS = _with(_DECODED, _EVENTS, _DURATIONS) + "SELECT * FROM durations WHERE outlier"

THRESHOLD_OUTLIERS = (
    _with(_DECODED, _EVENTS, _DURATIONS)
    + """SELECT window_start, stage, task, start_time, end_time, duration FROM durations
WHERE duration > 1"""
)

CAPTURED_DATASET = (
    _with(_DECODED, _EVENTS, _DURATIONS)
    + """SELECT window_start, stage AS "Stage", task AS "Task", start_time AS "StartTime",
       end_time AS "EndTime", duration AS "Duration", outlier AS "Outlier" FROM durations"""
)

_PAIRED = r"""
starts AS (SELECT DISTINCT stage, task, ts FROM events WHERE status = 'Running' AND ts IS NOT NULL),
finishes AS (SELECT DISTINCT stage, task, ts FROM events WHERE status = 'Finished' AND ts IS NOT NULL),
paired AS (
  SELECT s.stage, s.task, s.ts AS start_time,
         (SELECT min(f.ts) FROM finishes f
          WHERE f.stage = s.stage AND f.task = s.task
            AND f.ts >= s.ts AND f.ts <= s.ts + INTERVAL 600 SECOND) AS end_time
  FROM starts s)"""

STATUS_PAIRED = (
    _with(_DECODED, _EVENTS, _PAIRED)
    + """SELECT stage, task, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
       (epoch_us(end_time) - epoch_us(start_time)) <> 0 AS outlier
FROM paired"""
)

PAIRED_SLOW_TASKS = (
    _with(_DECODED, _EVENTS, _PAIRED)
    + """SELECT stage, task, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration
FROM paired WHERE epoch_us(end_time) - epoch_us(start_time) > 1000000"""
)

APP_PAIRED = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS)
    + r""", s AS (SELECT DISTINCT application, stage, task, ts FROM fevents WHERE status = 'Running' AND ts IS NOT NULL),
f AS (SELECT DISTINCT application, stage, task, ts FROM fevents WHERE status = 'Finished' AND ts IS NOT NULL),
p AS (
  SELECT s.application, s.stage, s.task, s.ts AS start_time,
         (SELECT min(f.ts) FROM f WHERE f.application = s.application AND f.stage = s.stage AND f.task = s.task
            AND f.ts >= s.ts AND f.ts <= s.ts + INTERVAL 600 SECOND) AS end_time
  FROM s)
SELECT application, stage, task, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
       (epoch_us(end_time) - epoch_us(start_time)) <> 0 AS outlier
FROM p"""
)

UNFINISHED = (
    _with(_DECODED, _EVENTS, _PAIRED)
    + "SELECT stage, task, start_time FROM paired WHERE end_time IS NULL"
)

LATE_EVENTS = (
    _with(_DECODED, _EVENTS)
    + """SELECT partition, "offset", stage, task, ts, window_end, "timestamp", lateness_seconds FROM (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000 + 15000000) AS window_end,
         (epoch_us("timestamp") - (CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000 + 15000000)) / 1e6
           AS lateness_seconds
  FROM events WHERE ts IS NOT NULL) WHERE lateness_seconds > 600"""
)

# Only events whose own message came in time; ``now`` has the latest times of all dated events.
_IN_TIME = r"""
now AS (SELECT max(ts) AS latest, max(epoch_us("timestamp")) AS arrived FROM all_events WHERE ts IS NOT NULL),
events AS (
  SELECT * FROM all_events
  WHERE epoch_us("timestamp") <= CAST(floor(epoch_us(ts) / {width}) AS BIGINT) * {width} + {wait})"""
_ALL_EVENTS = _EVENTS.replace("events AS (", "all_events AS (", 1)

CLOSED_DURATIONS = (
    _with(_DECODED, _ALL_EVENTS, _IN_TIME.format(width=15_000_000, wait=615_000_000), _DURATIONS)
    + "SELECT durations.* FROM durations, now WHERE window_end + INTERVAL 600 SECOND <= latest"
)

CLOSED_PAIRS = (
    _with(_DECODED, _ALL_EVENTS, _IN_TIME.format(width=1, wait=600_000_000), _PAIRED)
    + """SELECT stage, task, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
       (epoch_us(end_time) - epoch_us(start_time)) <> 0 AS outlier
FROM paired, now WHERE epoch_us(start_time) + 1200000000 < arrived"""
)

RETRIED_TASKS = (
    _with(_DECODED, _EVENTS)
    + """SELECT stage, split_part(task, '.', 1) AS task_index,
       count(DISTINCT regexp_extract(task, '^[^.]*\\.(.*)$', 1)) AS attempts,
       min(ts) AS first_start, max(ts) AS last_start
FROM events WHERE status = 'Running' AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT regexp_extract(task, '^[^.]*\\.(.*)$', 1)) >= 2"""
)

FILE_TASK_EVENTS = (
    _with(_TOKENS, "\nurecords AS (SELECT * FROM records)", _FILE_EVENTS)
    + "SELECT * FROM fevents"
)

APP_DURATIONS = _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _APP_DURATIONS) + "SELECT * FROM adurations"

APP_SKEW = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + r""", am AS (
  SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application,
         regexp_extract(content, 'in stage ([0-9.]+)', 1) AS stage,
         regexp_extract(content, 'task ([0-9.]+)', 1) AS task, ts,
         make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start
  FROM urecords
  WHERE regexp_extract(content, 'in stage ([0-9.]+)', 1) <> ''
    AND regexp_extract(content, 'task ([0-9.]+)', 1) <> ''),
st AS (
  SELECT application, stage, task, window_start, count(*) AS n,
         sum(CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)) AS s,
         sum(CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)
             * CAST(epoch_us(ts) - epoch_us(window_start) AS HUGEINT)) AS q,
         avg(epoch(ts)) AS mean_ts, stddev_samp(epoch(ts)) AS stddev_ts
  FROM am GROUP BY ALL)
SELECT a.application, a.stage, a.task, a.window_start, epoch(a.ts) AS ts_epoch, st.mean_ts, st.stddev_ts,
       CASE WHEN st.n > 1 THEN
         (st.n * CAST(epoch_us(a.ts) - epoch_us(a.window_start) AS HUGEINT) - st.s)
           * (st.n * CAST(epoch_us(a.ts) - epoch_us(a.window_start) AS HUGEINT) - st.s) * (st.n - 1)
         > st.n * (st.n * st.q - st.s * st.s) END AS outlier
FROM am a JOIN st USING (application, stage, task, window_start)"""
)

APPLICATION_HEALTH = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS)
    + r"""SELECT r.application, r.lines, r.first_ts, r.last_ts,
       coalesce(e.running, 0) AS running_events, coalesce(e.finished, 0) AS finished_events,
       r.failed_lines, r.cancelled_lines
FROM (SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application, count(*) AS lines,
             min(ts) AS first_ts, max(ts) AS last_ts,
             count(*) FILTER (WHERE starts_with(content, 'Error while running task ')) AS failed_lines,
             count(*) FILTER (WHERE starts_with(content, 'Cancelled task ')) AS cancelled_lines
      FROM urecords GROUP BY 1) r
LEFT JOIN (SELECT application, count(*) FILTER (WHERE status = 'Running') AS running,
                  count(*) FILTER (WHERE status = 'Finished') AS finished
           FROM fevents GROUP BY 1) e USING (application)"""
)

CLOCK_RESET_FILES = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + """SELECT source_file, count(*) FILTER (WHERE ts < TIMESTAMP '2000-01-01') AS old_lines,
       min(ts) FILTER (WHERE ts < TIMESTAMP '2000-01-01') AS min_ts,
       max(ts) FILTER (WHERE ts < TIMESTAMP '2000-01-01') AS max_ts, count(*) AS total_lines
FROM urecords GROUP BY 1 HAVING count(*) FILTER (WHERE ts < TIMESTAMP '2000-01-01') > 0"""
)

DUPLICATE_FILES = """SELECT source_file, count(*) AS lines, max(c) AS copies
FROM (SELECT source_file, line_no, count(*) AS c FROM log_lines GROUP BY 1, 2)
GROUP BY 1 HAVING max(c) > 1"""

COMPONENT_VOLUME = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + """SELECT CAST(row_number() OVER (ORDER BY lines DESC, component COLLATE "binary") AS INT) AS rank,
       component, lines, lines / (SELECT count(*) FROM urecords) AS share
FROM (SELECT component, count(*) AS lines FROM urecords GROUP BY 1)
ORDER BY lines DESC, component LIMIT 20"""
)

ACTIVITY_SESSIONS = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + """SELECT source_file, min(ts) AS session_start, max(ts) + INTERVAL 60 SECOND AS session_end,
       sum(n) AS lines
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) >= 60 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source_file ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, lag(ts) OVER (PARTITION BY source_file ORDER BY ts) AS prev
            FROM (SELECT source_file, ts, count(*) AS n FROM urecords GROUP BY 1, 2)))
GROUP BY source_file, session"""
)

CROSS_APP_COLLISIONS = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS)
    + """SELECT make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS window_start,
       stage, task, count(DISTINCT application) AS applications, count(*) AS events
FROM fevents WHERE ts IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT application) >= 2"""
)

_TRACES = r"""
ulines AS (SELECT DISTINCT source_file, line_no, value FROM log_lines),
cls AS (
  SELECT u.source_file, u.line_no,
         CASE WHEN suffix(u.value, chr(13)) THEN left(u.value, length(u.value) - 1) ELSE u.value END AS txt,
         r.line_no IS NOT NULL AS accepted
  FROM ulines u LEFT JOIN (SELECT DISTINCT source_file, line_no FROM records) r
       USING (source_file, line_no)),
owned AS (
  SELECT *, max(CASE WHEN accepted THEN line_no END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS owner
  FROM cls),
traces AS (
  SELECT t.source_file, t.owner AS line_no, r.ts, r.level, r.component, r.content,
         string_agg(t.txt, chr(10) ORDER BY t.line_no) AS trace, CAST(count(*) AS INT) AS trace_lines
  FROM owned t JOIN (SELECT DISTINCT * FROM records) r
       ON r.source_file = t.source_file AND r.line_no = t.owner
  WHERE NOT t.accepted AND t.txt <> '' AND t.owner IS NOT NULL
  GROUP BY ALL)"""

STACK_TRACES = _with(_TOKENS, _TRACES) + "SELECT * FROM traces"

EXCEPTION_COUNTS = (
    _with(_TOKENS, _TRACES)
    + r"""SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application,
       trim(split_part(split_part(trace, chr(10), 1), ':', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS exception,
       count(*) AS traces, count(DISTINCT source_file) AS files
FROM traces GROUP BY 1, 2"""
)

FINISHED_PER_MINUTE = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS)
    + """SELECT source_file, date_trunc('minute', ts) AS minute, count(*) AS finished
FROM fevents WHERE status = 'Finished' AND ts IS NOT NULL GROUP BY 1, 2"""
)

HOURLY_OUTLIERS = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _APP_DURATIONS)
    + """SELECT application, date_trunc('hour', window_start) AS hour, count(*) AS windows,
       count(*) FILTER (WHERE outlier) AS outliers, count(*) FILTER (WHERE duration IS NULL) AS unfinished
FROM adurations GROUP BY 1, 2"""
)

LEVEL_COUNTS = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + r"""SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application,
       date_trunc('hour', ts) AS hour, level, count(*) AS lines
FROM urecords GROUP BY 1, 2, 3"""
)

OUT_OF_ORDER = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + """SELECT source_file, line_no, ts, prev_max_ts,
       CAST(epoch(prev_max_ts) - epoch(ts) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(ts) OVER (PARTITION BY source_file ORDER BY line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
      FROM urecords)
WHERE ts < prev_max_ts"""
)

SLOWEST_TASKS = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _APP_DURATIONS)
    + """SELECT application, stage, CAST(rank AS INT) AS rank, task, window_start, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY application, stage
                               ORDER BY duration DESC, task COLLATE "binary", window_start) AS rank
  FROM adurations WHERE duration IS NOT NULL) WHERE rank <= 3"""
)

STAGE_SUMMARY = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _APP_DURATIONS)
    + """SELECT application, stage, count(*) AS windows, count(duration) AS timed,
       avg(duration) AS mean_duration, max(duration) AS max_duration,
       count(*) FILTER (WHERE outlier) AS outliers
FROM adurations GROUP BY 1, 2"""
)

STAGE_ZSCORE = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS, _APP_DURATIONS)
    + """SELECT d.application, d.stage, d.task, d.window_start, d.duration, s.mean_duration, s.stddev_duration
FROM (SELECT * FROM adurations WHERE duration IS NOT NULL) d
JOIN (SELECT application, stage, count(*) AS n, sum(CAST(duration AS HUGEINT)) AS s,
             sum(CAST(duration AS HUGEINT) * CAST(duration AS HUGEINT)) AS q,
             avg(duration) AS mean_duration, stddev_samp(duration) AS stddev_duration
      FROM adurations WHERE duration IS NOT NULL GROUP BY 1, 2) s USING (application, stage)
WHERE s.n > 1
  AND (s.n * CAST(d.duration AS HUGEINT) - s.s) * (s.n * CAST(d.duration AS HUGEINT) - s.s) * (s.n - 1)
      > s.n * (s.n * s.q - s.s * s.s)"""
)

FAILURES = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + r"""SELECT application, stage, task, fate, min(ts) AS first_ts, count(*) AS lines FROM (
  SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application,
         regexp_extract(content, 'in stage ([0-9]+\.[0-9]+)', 1) AS stage,
         regexp_extract(content, 'task ([0-9]+\.[0-9]+)', 1) AS task,
         CASE WHEN starts_with(content, 'Error while running task ') THEN 'failed'
              WHEN starts_with(content, 'Cancelled task ') THEN 'cancelled' END AS fate, ts
  FROM urecords)
WHERE fate IS NOT NULL AND stage <> '' AND task <> '' GROUP BY 1, 2, 3, 4"""
)

LIFECYCLE = (
    _with(_TOKENS, _UNIQUE_RECORDS, _FILE_EVENTS)
    + """SELECT application, stage, task,
       count(*) FILTER (WHERE status = 'Running') AS running_events,
       count(*) FILTER (WHERE status = 'Finished') AS finished_events,
       min(ts) FILTER (WHERE status = 'Running') AS first_running,
       min(ts) FILTER (WHERE status = 'Finished') AS first_finished,
       CASE WHEN min(ts) FILTER (WHERE status = 'Finished') >= min(ts) FILTER (WHERE status = 'Running')
            THEN epoch(min(ts) FILTER (WHERE status = 'Finished')) - epoch(min(ts) FILTER (WHERE status = 'Running'))
       END AS elapsed
FROM fevents WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""
)

ERROR_BURSTS = (
    _with(_TOKENS, _UNIQUE_RECORDS)
    + r""", pm AS (
  SELECT regexp_extract(source_file, '/logs/([^/]*)/', 1) AS application, component,
         date_trunc('minute', ts) AS minute,
         count(*) FILTER (WHERE level IN ('WARN', 'ERROR')) AS errors, count(*) AS records
  FROM urecords GROUP BY 1, 2, 3),
st AS (
  SELECT application, component, count(*) AS n, sum(CAST(errors AS HUGEINT)) AS s,
         sum(CAST(errors AS HUGEINT) * CAST(errors AS HUGEINT)) AS q,
         avg(errors) AS mean_errors, stddev_samp(errors) AS stddev_errors
  FROM pm GROUP BY 1, 2)
SELECT pm.application, pm.component, pm.minute, pm.errors, pm.records, st.mean_errors, st.stddev_errors
FROM pm JOIN st ON pm.application = st.application AND pm.component IS NOT DISTINCT FROM st.component
WHERE st.n > 1 AND st.n * pm.errors - st.s > 0
  AND (st.n * pm.errors - st.s) * (st.n * pm.errors - st.s) * (st.n - 1) > 9 * st.n * (st.n * st.q - st.s * st.s)"""
)

LATEST_STAGED = """SELECT "Stage", "Task", window_start, "StartTime", "EndTime", "Duration", "Outlier", "batchId" FROM (
  SELECT *, make_timestamp(CAST(floor(epoch_us("StartTime") / 15000000) AS BIGINT) * 15000000) AS window_start,
         row_number() OVER (
           PARTITION BY "Stage", "Task",
                        make_timestamp(CAST(floor(epoch_us("StartTime") / 15000000) AS BIGINT) * 15000000)
           ORDER BY "batchId" DESC, "EndTime" IS NOT NULL DESC, "EndTime" DESC) AS rn
  FROM task_batches) WHERE rn = 1"""

COMBINED_BATCHES = """SELECT "Stage", "Task", "StartTime", "EndTime", "Duration", "Outlier" FROM task_batches"""

TRAINING_ROWS = """SELECT "Stage", "Task", "StartTime", CASE WHEN "Outlier" THEN 1 ELSE 0 END AS label,
       coalesce("Duration", 0.0) AS duration FROM labelled_tasks"""

SPLIT_ROWS = (
    """SELECT *, CASE WHEN substr(md5("Stage" || '|' || "Task"), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS part
FROM ("""
    + TRAINING_ROWS
    + ")"
)

LABEL_RULE_AGREEMENT = """SELECT "Outlier" AS label, "Duration" <> 0 AS rule_verdict, count(*) AS rows
FROM labelled_tasks GROUP BY 1, 2"""


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text of its restatement."""
    return {
        "scan_log_directory": SCANNED_LINES,
        "parse_log_lines": PARSED_RECORDS,
        "rejected_log_lines": REJECTED_LINES,
        "number_log_lines": NUMBERED_RECORDS,
        "file_stream_ingest": SCANNED_RECORDS,
        "decode_log_messages": DECODED_MESSAGES,
        "malformed_message_quarantine": QUARANTINED_MESSAGES,
        "inspect_message_stream": MESSAGE_TEXT,
        "message_lateness": LATENESS_BY_HOUR,
        "topic_partition_summary": PARTITION_SUMMARY,
        "duplicate_messages": REPEATED_MESSAGES,
        "stream_message_dedup": FIRST_COPIES,
        "stream_error_rate_sliding": SLIDING_ERROR_RATE,
        "task_events": TASK_EVENTS,
        "stream_task_events": TASK_EVENTS,
        "task_mentions": TASK_MENTIONS,
        "task_time_stats": MENTION_TIME_STATS,
        "time_skew_detection": SKEW_VERDICTS,
        "skew_outliers": SKEW_OUTLIERS,
        "slow_task_detection": WINDOWED_DURATIONS,
        "restart_duration_stream": WINDOWED_DURATIONS,
        "slow_task_outliers": RULE_OUTLIERS,
        "threshold_duration_outliers": THRESHOLD_OUTLIERS,
        "labelled_dataset_capture": CAPTURED_DATASET,
        "restart_dataset_capture": CAPTURED_DATASET,
        "status_paired_durations": STATUS_PAIRED,
        "watermarked_stream_durations": CLOSED_DURATIONS,
        "live_paired_durations": CLOSED_PAIRS,
        "unfinished_tasks": UNFINISHED,
        "paired_slow_tasks": PAIRED_SLOW_TASKS,
        "per_application_paired_durations": APP_PAIRED,
        "late_task_events": LATE_EVENTS,
        "task_retry_report": RETRIED_TASKS,
        "task_events_from_files": FILE_TASK_EVENTS,
        "per_application_task_durations": APP_DURATIONS,
        "per_application_skew_detection": APP_SKEW,
        "application_health_summary": APPLICATION_HEALTH,
        "clock_reset_lines": CLOCK_RESET_FILES,
        "duplicate_log_files": DUPLICATE_FILES,
        "component_volume": COMPONENT_VOLUME,
        "container_activity_sessions": ACTIVITY_SESSIONS,
        "cross_app_task_collisions": CROSS_APP_COLLISIONS,
        "stack_trace_assembly": STACK_TRACES,
        "exception_summary": EXCEPTION_COUNTS,
        "executor_task_throughput": FINISHED_PER_MINUTE,
        "hourly_outlier_counts": HOURLY_OUTLIERS,
        "log_level_counts_hourly": LEVEL_COUNTS,
        "out_of_order_lines": OUT_OF_ORDER,
        "slowest_tasks_per_stage": SLOWEST_TASKS,
        "stage_duration_summary": STAGE_SUMMARY,
        "stage_zscore_outliers": STAGE_ZSCORE,
        "task_failure_report": FAILURES,
        "task_lifecycle": LIFECYCLE,
        "error_bursts": ERROR_BURSTS,
        "latest_staged_rows": LATEST_STAGED,
        "combine_staged_batches": COMBINED_BATCHES,
        "dataset_csv_roundtrip": COMBINED_BATCHES,
        "training_rows": TRAINING_ROWS,
        "train_test_split": SPLIT_ROWS,
        "label_rule_agreement": LABEL_RULE_AGREEMENT,
    }
