"""DuckDB SQL for the expected output of the streaming jobs in `streams` after all input is processed."""

from leadmill.queries.cleaning_sql import CLEAN_AND_SCORE
from leadmill.queries.common_sql import build_scored_leads_sql
from leadmill.queries.dashboard_sql import figures
from leadmill.queries.history_sql import STAMP_RUN
from leadmill.queries.progress_sql import (
    RUN_HISTORY,
    RUN_PROGRESS_TIMELINE,
    TAIL_RUN_LOG,
)
from leadmill.queries.saved_sql import LOAD_SAVED_LEADS

STREAM_INGEST = f"""
FROM (SELECT * EXCLUDE (business_type, country) REPLACE (coalesce(business_name, '') AS business_name)
      FROM ({STAMP_RUN}))
QUALIFY seq = min(seq) OVER (PARTITION BY spin, business_name)
"""

STREAM_RESCORE = f"SELECT * EXCLUDE (id) FROM ({CLEAN_AND_SCORE})"

STREAM_RUN_PROGRESS = f"""
SELECT * EXCLUDE (event_seq, ts, event_type) FROM ({RUN_PROGRESS_TIMELINE})
QUALIFY event_seq = max(event_seq) OVER (PARTITION BY run_id)
"""

STREAM_RUN_MONITOR = f"""
WITH logs AS (
    SELECT run_id, count(*) AS log_lines, string_agg(line, chr(10) ORDER BY line_no) AS log
    FROM ({TAIL_RUN_LOG}) GROUP BY run_id
)
SELECT run_id, business_type, country, max_cities, progress.* EXCLUDE (run_id), started_at,
       CASE WHEN state IN ('running', 'stopping')
            THEN greatest(date_diff('microsecond', started_at, TIMESTAMP '2025-01-01') // 1000000, 0)
            ELSE seconds END AS elapsed_seconds,
       coalesce(log_lines, 0)::INT AS log_lines, coalesce(log, '') AS log,
       status, cancelled, leads_found, run_leads, duration
FROM ({STREAM_RUN_PROGRESS}) AS progress JOIN ({RUN_HISTORY}) AS history USING (run_id) LEFT JOIN logs USING (run_id)
"""

STREAM_LIVE_STATS = f"SELECT * EXCLUDE (ord) FROM ({figures(LOAD_SAVED_LEADS)})"

STREAM_BACKGROUND_RUNS = build_scored_leads_sql(
    f"FROM ({STAMP_RUN}) WHERE job_id IN (SELECT run_id FROM run_events WHERE event_type = 'run_done')"
)
