"""Reference SQL (DuckDB) for the run log queries, used to compute expected results in tests."""

from tablesync.plans.projects.sql import listed_projects

RUN_SUMMARY = """
SELECT project_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS elapsed_micros,
       CASE WHEN bool_or(event = 'fail') THEN 'failed'
            WHEN bool_or(log_type = 'run' AND event = 'end') THEN 'succeeded'
            ELSE 'unfinished' END AS status,
       coalesce(sum(row_count), 0)::BIGINT AS rows_affected, count(*) AS log_rows
FROM (SELECT DISTINCT * FROM run_log) GROUP BY project_id, run_id"""

_EXECUTIONS = """
executions AS (
    SELECT project_id, run_id, package_name, bool_or(event = 'fail') AS failed,
           sum(row_count) FILTER (event = 'end') AS affected,
           min(logged_at) FILTER (event = 'start') AS started_at,
           epoch_us(max(logged_at) FILTER (event = 'end')) - epoch_us(started_at) AS micros,
           if(micros >= 0, micros / 1e6, NULL) AS seconds
    FROM (SELECT DISTINCT * FROM run_log) WHERE log_type = 'package' AND package_name IS NOT NULL
    GROUP BY project_id, run_id, package_name)"""

PACKAGE_RUN_STATS = f"""WITH {_EXECUTIONS}
SELECT project_id, package_name, count(*) AS executions, count(*) FILTER (failed) AS failures,
       coalesce(sum(affected), 0)::BIGINT AS rows_affected, median(seconds) AS median_seconds,
       max(seconds) AS max_seconds
FROM executions GROUP BY ALL"""

PROJECT_RUN_STATUS = f"""
WITH runs AS (
    SELECT *, row_number() OVER latest_first AS age,
           count(*) FILTER (status = 'succeeded') OVER latest_first AS successes_since
    FROM ({RUN_SUMMARY}) WHERE started_at < TIMESTAMP '2024-04-01'
    WINDOW latest_first AS (PARTITION BY project_id ORDER BY started_at DESC, run_id DESC))
SELECT project_id, count(run_id) AS runs, arg_min(status, age) AS last_status,
       max(started_at) FILTER (status = 'succeeded') AS last_success_at,
       count(*) FILTER (status = 'failed' AND successes_since = 0) AS failures_since,
       coalesce(last_success_at < TIMESTAMP '2024-03-25', true) AS overdue
FROM projects LEFT JOIN runs USING (project_id) GROUP BY project_id"""

CONCURRENT_RUN_AUDIT = f"""
WITH runs AS MATERIALIZED ({RUN_SUMMARY})
SELECT r.project_id, r.run_id, r.started_at, count(*) AS blocking_runs, max(o.ended_at) AS clear_at
FROM runs r JOIN {listed_projects("Cannot Run While Any", "Is Running")} USING (project_id)
JOIN runs o ON o.project_id = listed_id AND (o.project_id, o.run_id) <> (r.project_id, r.run_id)
 AND o.started_at <= r.started_at AND o.ended_at > r.started_at
GROUP BY ALL"""

ROW_COUNT_ANOMALIES = """
SELECT log_id, project_id, package_name, logged_at, row_count,
       median(row_count) OVER recent AS usual_rows,
       CASE WHEN row_count > 10 * usual_rows THEN 'spike'
            WHEN 10 * row_count < usual_rows THEN 'drop' END AS kind
FROM (SELECT DISTINCT * FROM run_log)
WHERE log_type = 'package' AND event = 'end' AND package_name IS NOT NULL
  AND logged_at IS NOT NULL AND row_count IS NOT NULL
WINDOW recent AS (PARTITION BY project_id, package_name ORDER BY logged_at, log_id
                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND kind IS NOT NULL"""

_JUDGED_LOG = """
judged AS (
    SELECT *, coalesce(logged_at < TIMESTAMP '2024-04-01' - to_days(keep_days), false) AS expired
    FROM run_log LEFT JOIN (
        SELECT setting_name AS log_database, qualifier AS log_type,
               max(try_cast(setting_value AS INT)) AS keep_days
        FROM app_config
        WHERE section = 'retention' AND regexp_full_match(setting_value, ' *[0-9]{1,5} *')
        GROUP BY ALL) USING (log_database, log_type))"""

LOG_CLEANUP = f"""WITH {_JUDGED_LOG}
SELECT log_database, log_type, keep_days, count(*) FILTER (expired) AS deleted_rows,
       count(*) FILTER (NOT expired) AS kept_rows,
       min(logged_at) FILTER (NOT expired) AS oldest_kept, 0 AS status_code
FROM judged GROUP BY ALL"""

LOG_CLEANUP_RESUME = f"""WITH {_JUDGED_LOG}
SELECT * EXCLUDE (keep_days, expired) FROM judged WHERE NOT expired"""

RUN_DURATIONS = """
SELECT project_id, epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS micros
FROM run_log GROUP BY project_id, run_id
HAVING bool_or(log_type = 'run' AND event = 'end' AND logged_at IS NOT NULL)"""

# Baseline the time model must beat: the per-package median, or the global median if unseen.
TIMES_BY_MEDIAN = f"""WITH {_EXECUTIONS},
training AS (FROM executions WHERE seconds IS NOT NULL AND started_at < TIMESTAMP '2024-03-11')
SELECT project_id, run_id, package_name, seconds AS actual_seconds,
       coalesce(usual, (SELECT median(seconds) FROM training)) AS predicted_seconds
FROM executions
LEFT JOIN (SELECT project_id, package_name, median(seconds) AS usual FROM training GROUP BY ALL)
     USING (project_id, package_name)
WHERE seconds IS NOT NULL AND started_at >= TIMESTAMP '2024-03-11'"""

# Baseline the risk model must match: per-project failure rates smoothed towards the global rate
# with a fixed prior weight of five runs.
RISKS_BY_FIXED_PRIOR = f"""
WITH runs AS (SELECT *, status = 'failed' AS failed FROM ({RUN_SUMMARY})),
training AS (FROM runs WHERE started_at < TIMESTAMP '2024-03-11')
SELECT project_id, run_id, failed,
       (coalesce(failures, 0) + 5 * (SELECT avg(failed::INT) FROM training))
           / (coalesce(total, 0) + 5) AS risk
FROM runs LEFT JOIN (SELECT project_id, count(*) AS total, count(*) FILTER (failed) AS failures
                     FROM training GROUP BY ALL) USING (project_id)
WHERE started_at >= TIMESTAMP '2024-03-11'"""
