"""DuckDB SQL equivalents of the queries in `saved`."""

from leadmill.queries.common_sql import (
    CONTACT_COLUMNS_SQL,
    DERIVED_COLUMNS_SQL,
    LEAD_COLUMNS_SQL,
    cleaned,
    build_select_list,
    number,
    scored,
    trimmed,
)

LOAD_SAVED_LEADS = f"""
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS id,
       {build_select_list(trimmed, LEAD_COLUMNS_SQL)},
       {build_select_list(number, "contact_completeness, lead_score")},
       if({trimmed("priority")} IN ('Hot', 'Warm'), {trimmed("priority")}, 'Cold') AS priority
FROM saved_leads
"""

RESCORE_SAVED_LEADS = f"""
SELECT seq, old_score, old_priority, {DERIVED_COLUMNS_SQL},
       CASE WHEN priority = old_priority THEN 'same'
            WHEN priority = 'Hot' OR old_priority = 'Cold' THEN 'up'
            ELSE 'down' END AS tier_move
FROM (SELECT seq, lead_score AS old_score, priority AS old_priority FROM ({LOAD_SAVED_LEADS}))
JOIN ({scored(f"SELECT seq, {build_select_list(cleaned, CONTACT_COLUMNS_SQL)} FROM saved_leads")}) USING (seq)
"""


def _normalize_url(column: str) -> str:
    link = f"nullif({trimmed(column)}, '')"
    return f"if(regexp_matches({link}, '^[hH][tT][tT][pP][sS]?://'), {link}, 'https://' || {link})"


NORMALIZE_LINKS = f"SELECT seq, {build_select_list(_normalize_url, 'website, instagram, facebook, linkedin')} FROM saved_leads"

ENRICH_LEADS = f"""
SELECT seq, {trimmed("business_name")} AS company, 'Ecommerce' AS industry, 'High' AS lead_quality
FROM saved_leads WHERE company <> ''
"""

RENDER_OUTREACH = f"""
SELECT seq, {trimmed("business_name")} AS company, {trimmed("email")} AS email,
       concat_ws(chr(10) || chr(10),
                 'Hello ' || company || ',', 'May we show you how to reach more customers?', 'Kind regards') AS message
FROM saved_leads WHERE company <> ''
"""

SCREEN_INCOMING_LEADS = f"""
WITH delivered AS (SELECT DISTINCT seq, {build_select_list(cleaned, "business_name, phone, email")} FROM incoming_leads),
     terms AS (UNPIVOT delivered ON business_name, phone, email INTO NAME kind VALUE term),
     matches AS (
         SELECT terms.seq, kind, saved.seq AS saved_seq, business_name, lead_score
         FROM (SELECT seq, kind, lower(term) AS term FROM terms WHERE term <> '') terms
         JOIN (
             SELECT *, unnest([lower(f) FOR f IN [business_name, phone, email, website, city]]) AS field
             FROM ({LOAD_SAVED_LEADS})
         ) saved ON contains(field, term)
         GROUP BY terms.seq, kind, saved.seq, business_name, lead_score
     )
SELECT seq,
       count(*) FILTER (kind = 'business_name') AS name_matches,
       count(*) FILTER (kind = 'phone') AS phone_matches,
       count(*) FILTER (kind = 'email') AS email_matches,
       first(saved_seq ORDER BY lead_score DESC, saved_seq) AS saved_seq,
       first(matches.business_name ORDER BY lead_score DESC, saved_seq) AS saved_name,
       max(lead_score) AS saved_score
FROM delivered LEFT JOIN matches USING (seq)
GROUP BY seq
"""

SCREEN_BY_INDEX = SCREEN_INCOMING_LEADS
