"""DuckDB SQL equivalents of the queries in `history`."""

from leadmill.queries.common_sql import TEXT_COLUMNS_SQL, build_select_list, trimmed

VALIDATE_JOBS = f"""
WITH understood AS (
         SELECT job_id, {build_select_list(trimmed, "business_type, country")}, coalesce(max_cities, 30) AS max_cities, started_at
         FROM scrape_jobs),
     checked AS (
         SELECT *, CASE WHEN business_type = '' THEN 'Business type is required'
                        WHEN country = '' THEN 'Country is required'
                        WHEN max_cities < 1 THEN 'Max cities must be at least 1'
                        WHEN max_cities > 200 THEN 'Max cities must be at most 200' END AS "error"
         FROM understood)
SELECT job_id, business_type, country, max_cities, "error" IS NULL AS ok, "error",
       if(ok, business_type || ' in ' || country || strftime(started_at, ' (%Y-%m-%d %H:%M)'), NULL) AS spin,
       if(ok, strftime(started_at, '%Y-%m-%d %H:%M:%S'), NULL) AS scraped_at
FROM checked
"""

STAMP_RUN = f"""
SELECT DISTINCT seq, job_id, {TEXT_COLUMNS_SQL} FROM incoming_leads JOIN ({VALIDATE_JOBS}) USING (job_id) WHERE ok
"""

REPLACE_RUN = f"""
WITH delivered AS ({STAMP_RUN})
FROM (SELECT 'history' AS origin, seq, {TEXT_COLUMNS_SQL} FROM raw_leads ANTI JOIN delivered USING (spin)
      UNION ALL
      SELECT 'current', seq, {TEXT_COLUMNS_SQL} FROM delivered)
QUALIFY row_number() OVER (PARTITION BY coalesce(business_name, ''), coalesce(spin, '') ORDER BY seq) = 1
"""

RUN_OWNERSHIP = f"""
SELECT spin, (origin = 'current')::BIGINT AS "owner", count(*) AS leads FROM ({REPLACE_RUN}) GROUP BY ALL
"""

MERGE_JOB_OUTPUTS = f"""
SELECT origin, seq, job_id, {TEXT_COLUMNS_SQL}, contact_completeness, lead_score, priority
FROM (SELECT 'saved' AS origin, * FROM saved_leads UNION ALL BY NAME SELECT 'job' AS origin, * FROM ({STAMP_RUN}))
QUALIFY row_number() OVER (PARTITION BY coalesce(business_name, '') ORDER BY job_id NULLS FIRST, seq) = 1
"""

RECORD_FINISHED_CITIES = f"""
WITH listed AS (SELECT DISTINCT job_id, {trimmed("city")} AS city FROM city_ledger),
     reported AS (SELECT run_id AS job_id, {trimmed("city")} AS city FROM run_events WHERE event_type = 'city_done')
FROM (SELECT *, 'ledger' AS origin FROM listed UNION ALL SELECT *, 'event' FROM (FROM reported EXCEPT FROM listed))
WHERE city <> '' AND job_id NOT IN (SELECT run_id FROM run_events WHERE event_type = 'run_done')
"""
