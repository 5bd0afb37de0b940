"""DuckDB reference SQL for the queries in `cleaning`."""

from leadmill.queries.common_sql import (
    DERIVED_COLUMNS_SQL,
    TEXT_COLUMNS_SQL,
    TIER_COUNTS_SQL,
    cleaned,
    build_select_list,
    build_scored_leads_sql,
)

CLEAN_AND_SCORE = f"""
SELECT seq, row_number() OVER (ORDER BY lead_score DESC, seq) - 1 AS id, {TEXT_COLUMNS_SQL}, {DERIVED_COLUMNS_SQL}
FROM ({build_scored_leads_sql("FROM raw_leads")})
"""

CLEANING_SUMMARY = f"""
SELECT if(EXISTS (FROM raw_leads), 'ok', 'no_leads') AS status,
       (SELECT count(*) FROM raw_leads) AS original_leads,
       count(*) AS cleaned_leads,
       {TIER_COUNTS_SQL}
FROM ({CLEAN_AND_SCORE})
"""

DEDUP_AUDIT = f"""
WITH tidy AS (SELECT seq, {build_select_list(cleaned, "spin, business_name, email, phone")} FROM raw_leads),
     by_name AS (SELECT *, min(seq) OVER (PARTITION BY spin, business_name) AS winner FROM tidy),
     by_email AS (
         SELECT * REPLACE (if(email = '', seq, min(seq) OVER (PARTITION BY spin, email)) AS winner)
         FROM by_name WHERE by_name.winner = seq),
     by_phone AS (
         SELECT * REPLACE (if(phone = '', seq, min(seq) OVER (PARTITION BY spin, phone)) AS winner)
         FROM by_email WHERE by_email.winner = seq)
SELECT seq, spin, 'same_name' AS outcome, winner AS lost_to FROM by_name WHERE winner <> seq
UNION ALL SELECT seq, spin, 'same_email', winner FROM by_email WHERE winner <> seq
UNION ALL SELECT seq, spin, 'same_phone', winner FROM by_phone WHERE winner <> seq
UNION ALL SELECT seq, spin, if(business_name = '', 'no_name', 'kept'), NULL FROM by_phone WHERE winner = seq
"""

DEDUP_ACROSS_RUNS = """
SELECT *, count(*) OVER same_name AS sightings, count(DISTINCT coalesce(spin, '')) OVER same_name AS runs
FROM raw_leads
WINDOW same_name AS (PARTITION BY coalesce(business_name, ''))
QUALIFY seq = min(seq) OVER same_name
"""

NEW_LEADS_PER_RUN = f"""
SELECT spin,
       count(*) AS leads,
       count(*) FILTER (is_new) AS new_leads,
       count(*) FILTER (NOT is_new) AS known_leads,
       count(*) FILTER (is_new AND priority = 'Hot') AS new_hot_leads,
       count(*) FILTER (is_new) / count(*) AS new_share
FROM (SELECT *, seq = min(seq) OVER (PARTITION BY business_name) AS is_new FROM ({CLEAN_AND_SCORE}))
GROUP BY spin
"""

RUN_QUALITY_REPORT = f"""
SELECT run AS spin,
       count(*) AS raw_rows,
       count(id) AS leads,
       {TIER_COUNTS_SQL},
       count(*) FILTER (has_website = 'Yes') AS with_website,
       count(*) FILTER (has_email = 'Yes') AS with_email,
       count(*) FILTER (has_social_media = 'Yes') AS with_social,
       count(DISTINCT city) FILTER (city <> '') AS cities,
       coalesce(avg(lead_score), 0) AS avg_score,
       coalesce(avg(contact_completeness), 0) AS avg_completeness
FROM (SELECT seq, {cleaned("spin")} AS run FROM raw_leads) LEFT JOIN ({CLEAN_AND_SCORE}) USING (seq)
GROUP BY run
"""

TOP_LEADS_PER_CITY = f"""
WITH best AS (
    FROM ({CLEAN_AND_SCORE}) WHERE city <> '' QUALIFY id = min(id) OVER (PARTITION BY city, business_name))
SELECT city, row_number() OVER (PARTITION BY city ORDER BY id)::INT AS lead_rank,
       seq, business_name, phone, email, spin, lead_score, priority
FROM best
QUALIFY lead_rank <= 25
"""
