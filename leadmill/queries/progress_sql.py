"""DuckDB SQL equivalents of the queries in `progress`."""

from leadmill.queries.history_sql import VALIDATE_JOBS

RUN_HISTORY = f"""
WITH seen AS (SELECT DISTINCT * FROM run_events),
     runs AS (
         SELECT run_id, arg_min(ts, event_seq) AS started_at,
                coalesce(sum(city_leads_count) FILTER (event_type = 'city_done'), 0)::BIGINT AS run_leads
         FROM seen GROUP BY run_id),
     endings AS (
         SELECT run_id, event_type AS ending, ts AS ended_at FROM seen
         WHERE event_type IN ('run_done', 'run_cancelled', 'run_error')
         QUALIFY event_seq = max(event_seq) OVER (PARTITION BY run_id)),
     totals AS (
         SELECT run_id, total_leads FROM seen WHERE event_type IN ('city_done', 'run_done')
         QUALIFY event_seq = max(event_seq) OVER (PARTITION BY run_id))
SELECT run_id, business_type, country, max_cities, started_at,
       CASE WHEN ending IS NULL THEN 'running' WHEN ending = 'run_error' THEN 'error' ELSE 'completed' END AS status,
       coalesce(ending = 'run_cancelled', false) AS cancelled,
       if(ending IS NULL, 0, coalesce(total_leads, 0)) AS leads_found,
       run_leads,
       greatest((epoch_us(ended_at) - epoch_us(started_at)) // 1000000, 0) AS "seconds",
       if("seconds" < 60, '', ("seconds" // 60) || 'm ') || ("seconds" % 60) || 's' AS duration
FROM runs LEFT JOIN endings USING (run_id) LEFT JOIN totals USING (run_id)
LEFT JOIN ({VALIDATE_JOBS}) ON job_id = run_id
"""

TAIL_RUN_LOG = """
WITH lines AS (
         SELECT DISTINCT run_id, event_seq, event_type, CASE event_type
             WHEN 'run_start' THEN 'Starting scrape'
             WHEN 'city_start' THEN concat('Starting city ', coalesce(city_index::TEXT, '?'), '/',
                                           coalesce(total_cities::TEXT, '?'), ': ', coalesce(city, '?'))
             WHEN 'businesses_found' THEN concat('Found ', coalesce(total_businesses, 0), ' businesses in ',
                                                 coalesce(city, '?'))
             WHEN 'city_done' THEN concat('Completed ', coalesce(city, '?'), ' — ', coalesce(city_leads_count, 0),
                                          ' leads found (total: ', coalesce(total_leads, 0), ')')
             WHEN 'log' THEN coalesce(message, '')
             WHEN 'stop_requested' THEN 'Stop requested'
             WHEN 'run_done' THEN concat('Scraping complete! Total leads: ', coalesce(total_leads, 0))
             WHEN 'run_cancelled' THEN 'Scrape was cancelled by user'
             WHEN 'run_error' THEN concat('Error: ', message) END AS line
         FROM run_events WHERE line IS NOT NULL),
     kept AS (FROM lines QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_seq DESC) <= 100)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY event_seq)::INT AS line_no, event_seq, event_type, line
FROM kept
"""

RUN_PROGRESS_TIMELINE = """
WITH changes AS (
    SELECT DISTINCT run_id, event_seq, ts, event_type,
           CASE event_type WHEN 'stop_requested' THEN 'stopping' WHEN 'run_error' THEN 'error'
                           WHEN 'run_cancelled' THEN 'completed' WHEN 'run_done' THEN 'completed' END AS to_state,
           CASE event_type WHEN 'city_start' THEN coalesce(city, '') END AS to_city,
           CASE event_type WHEN 'city_start' THEN coalesce(city_index, 0) END AS to_index,
           CASE event_type WHEN 'city_start' THEN coalesce(total_cities, 0) END AS to_cities,
           CASE event_type WHEN 'city_start' THEN 0
                           WHEN 'business_progress' THEN coalesce(business_index, 0) END AS to_business,
           CASE WHEN event_type = 'city_start' THEN 0
                WHEN event_type IN ('businesses_found', 'business_progress') THEN coalesce(total_businesses, 0)
           END AS to_businesses,
           CASE event_type WHEN 'city_done' THEN coalesce(city_index, 0) END AS to_completed,
           CASE WHEN event_type IN ('city_done', 'run_done') THEN coalesce(total_leads, 0) END AS to_leads,
           CASE WHEN event_type = 'run_done' THEN 100
                WHEN event_type IN ('city_start', 'city_done') THEN least(99, greatest(0, trunc(
                    coalesce(to_index - 1, to_completed)::DOUBLE / greatest(total_cities, 1) * 100)))::INT
           END AS to_percent,
           CASE event_type WHEN 'run_error' THEN [message] END AS to_error
    FROM run_events)
SELECT run_id, event_seq, ts, event_type,
       coalesce(last_value(to_state IGNORE NULLS) OVER so_far, 'running') AS state,
       coalesce(last_value(to_city IGNORE NULLS) OVER so_far, '') AS city,
       coalesce(last_value(to_index IGNORE NULLS) OVER so_far, 0) AS city_index,
       coalesce(last_value(to_cities IGNORE NULLS) OVER so_far, 0) AS total_cities,
       coalesce(last_value(to_business IGNORE NULLS) OVER so_far, 0) AS business_index,
       coalesce(last_value(to_businesses IGNORE NULLS) OVER so_far, 0) AS total_businesses,
       coalesce(last_value(to_completed IGNORE NULLS) OVER so_far, 0) AS cities_completed,
       coalesce(last_value(to_leads IGNORE NULLS) OVER so_far, 0) AS total_leads,
       coalesce(last_value(to_percent IGNORE NULLS) OVER so_far, 0) AS progress_pct,
       (last_value(to_error IGNORE NULLS) OVER so_far)[1] AS "error"
FROM changes
WINDOW so_far AS (PARTITION BY run_id ORDER BY event_seq)
"""
