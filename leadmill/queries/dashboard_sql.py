"""DuckDB reference SQL for the queries in `dashboard`."""

from leadmill.queries.cleaning_sql import CLEAN_AND_SCORE
from leadmill.queries.common_sql import LEAD_COLUMNS_SQL, TIER_COUNTS_SQL, trimmed
from leadmill.queries.saved_sql import LOAD_SAVED_LEADS

_DETAIL_COLUMNS_SQL = f"{LEAD_COLUMNS_SQL}, contact_completeness, lead_score, priority"


def _build_mean_sql(column: str) -> str:
    scaled_sum = f"sum(({column}::DECIMAL(24, 6) * 1000000)::HUGEINT)"
    return f"coalesce(sign({scaled_sum}) * ((abs({scaled_sum}) + 50000 * count(*)) // (100000 * count(*))) / 10, 0)"


def _build_stats_sql(leads_sql: str) -> str:
    return f"""
SELECT count(*) > 0 AS has_data, if(count(*) = 0, 'No leads generated yet.', NULL) AS message,
       count(*) AS total_leads,
       {TIER_COUNTS_SQL},
       if(count(*) = 0, 0, {_build_mean_sql("lead_score")}) AS avg_score,
       if(count(*) = 0, 0, {_build_mean_sql("contact_completeness")}) AS avg_completeness
FROM ({leads_sql})
"""


def _build_charts_sql(leads_sql: str) -> str:
    return f"""
SELECT chart, "label", ord, count(seq) AS leads
FROM (VALUES ('priority', 'Hot', 1, NULL, NULL), ('priority', 'Warm', 2, NULL, NULL),
             ('priority', 'Cold', 3, NULL, NULL),
             ('score', '0-20', 1, 0, 20), ('score', '21-40', 2, 21, 40), ('score', '41-60', 3, 41, 60),
             ('score', '61-80', 4, 61, 80), ('score', '81-100', 5, 81, 100),
             ('completeness', '0-25%', 1, 0, 25), ('completeness', '26-50%', 2, 26, 50),
             ('completeness', '51-75%', 3, 51, 75), ('completeness', '76-100%', 4, 76, 100)
     ) bars(chart, "label", ord, low, high)
LEFT JOIN ({leads_sql}) ON CASE chart WHEN 'priority' THEN priority = "label"
                                  WHEN 'score' THEN lead_score BETWEEN low AND high
                                  ELSE contact_completeness BETWEEN low AND high END
GROUP BY ALL
"""


def figures(leads_sql: str) -> str:
    """Return SQL that computes all dashboard metrics (statistics, charts and runs) for a query of leads."""
    return f"""
WITH shown AS MATERIALIZED ({leads_sql})
SELECT 'stats' AS section, unnest(['total_leads', 'avg_score', 'avg_completeness']) AS "label",
       unnest([1, 2, 3])::BIGINT AS ord, unnest([total_leads, avg_score, avg_completeness])::DOUBLE AS amount
FROM ({_build_stats_sql("FROM shown")})
UNION ALL FROM ({_build_charts_sql("FROM shown")})
UNION ALL SELECT 'runs', spin, row_number() OVER (ORDER BY spin), count(*) FROM shown WHERE spin <> '' GROUP BY spin
"""


DASHBOARD_REFRESH = figures(CLEAN_AND_SCORE)

LEAD_STATS = _build_stats_sql(LOAD_SAVED_LEADS)

LEAD_CHARTS = _build_charts_sql(LOAD_SAVED_LEADS)

DISTINCT_RUNS = f"""
SELECT spin, row_number() OVER (ORDER BY spin) AS sort_position FROM ({LOAD_SAVED_LEADS}) WHERE spin <> '' GROUP BY spin
"""

COLUMN_WIDTH_PROFILE = f"""
WITH headers AS (
    SELECT unnest(['Business Name', 'Phone', 'Email', 'Website', 'Instagram', 'Facebook', 'LinkedIn', 'City',
                   'Lead Score', 'Priority', 'Contact Completeness %']) AS "header",
           unnest(range(1, 12))::INT AS ord)
SELECT "header", ord,
       greatest(length("header"), max(length([business_name, phone, email, website, instagram, facebook, linkedin, city,
                                              lead_score::TEXT, priority, contact_completeness::TEXT][ord])))::INT
           AS longest,
       least(greatest(longest + 2, 10), 50) AS width
FROM headers LEFT JOIN ({LOAD_SAVED_LEADS}) ON true
GROUP BY "header", ord
"""

BROWSE_LEADS = f"""
SELECT id, row_number() OVER (ORDER BY lower(business_name), id) AS sort_position, {_DETAIL_COLUMNS_SQL}
FROM ({LOAD_SAVED_LEADS})
WHERE list_bool_or([regexp_matches(lower(f), 'bistro|caf.|gym|www')
                    FOR f IN [business_name, phone, email, website, city]])
  AND priority = 'Warm' AND lead_score BETWEEN 40 AND 69 AND left(scraped_at, 10) BETWEEN '2024-02-01' AND '2024-11-30'
"""

PAGINATE_LEADS = f"""
SELECT least(total_pages, 2) AS page, total, total_pages, sort_position, seq, {_DETAIL_COLUMNS_SQL}
FROM (SELECT *, row_number() OVER (ORDER BY lower(business_name), seq) AS sort_position,
             count(*) OVER () AS total, (count(*) OVER () + 24) // 25 AS total_pages
      FROM ({LOAD_SAVED_LEADS}) WHERE lead_score >= 40)
WHERE (sort_position + 24) // 25 = page
"""

SORT_LEADS = f"""
SELECT seq, row_number() OVER (ORDER BY lower(email) DESC, seq) AS sort_position,
       business_name, email, lead_score, priority
FROM ({LOAD_SAVED_LEADS})
"""

EXPORT_LEADS = f"""
SELECT row_number() OVER (ORDER BY lead_score DESC, seq) AS row_no, business_name, phone, email, website,
       instagram, facebook, linkedin, city, lead_score, priority, contact_completeness
FROM ({LOAD_SAVED_LEADS}) WHERE lead_score >= 40
"""

SEARCH_LEADS = f"""
WITH terms AS (SELECT DISTINCT lower({trimmed("search_term")}) AS term FROM lead_requests WHERE term <> ''),
     patterns AS MATERIALIZED (
         SELECT term, if(TRY(regexp_matches('', term)) IS NULL, regexp_escape(term), term) AS pattern FROM terms),
     fields AS (
         SELECT seq, unnest([1, 2, 3, 4, 5]) AS place,
                unnest(['business_name', 'phone', 'email', 'website', 'city']) AS field,
                lower(unnest([business_name, phone, email, website, city])) AS content
         FROM ({LOAD_SAVED_LEADS}))
SELECT term, seq, string_agg(field, ',' ORDER BY place) AS matched_fields
FROM fields JOIN patterns ON regexp_matches(content, pattern)
GROUP BY term, seq
"""

SEARCH_BY_INDEX = SEARCH_LEADS

_REQUESTS_SQL = f"""
SELECT *, lower({trimmed("search_term")}) AS term,
       coalesce(min_score, 0) BETWEEN 0 AND 100 AND coalesce(max_score, 0) BETWEEN 0 AND 100
           AND NOT isnan(coalesce(min_score, 0) + coalesce(max_score, 0))
           AND coalesce(page, 1) >= 1 AND coalesce(page_size, 1) BETWEEN 1 AND 500 AS "valid"
FROM lead_requests
"""

FILTER_LEADS = f"""
SELECT request_id, l.seq
FROM ({_REQUESTS_SQL}) r
JOIN ({LOAD_SAVED_LEADS}) l
  ON lower(coalesce(r.priority, '')) IN ('', 'all', lower(l.priority))
 AND lower(coalesce(r.spin, '')) IN ('', 'all', lower(l.spin))
 AND lead_score BETWEEN coalesce(min_score, lead_score) AND coalesce(max_score, lead_score)
 AND left(scraped_at, 10) >= coalesce(start_date, '')
 AND (coalesce(end_date, '') = '' OR left(scraped_at, 10) <= end_date)
LEFT JOIN ({SEARCH_LEADS}) s ON s.term = r.term AND s.seq = l.seq
WHERE "valid" AND (r.term = '' OR s.seq IS NOT NULL)
"""

PAGE_METADATA = f"""
WITH counted AS (
         SELECT request_id, EXISTS (FROM saved_leads) AS has_data, count(seq) AS total,
                coalesce(page, 1) AS wanted, coalesce(page_size, 25) AS size
         FROM ({_REQUESTS_SQL}) LEFT JOIN ({FILTER_LEADS}) USING (request_id)
         WHERE "valid" GROUP BY request_id, page, page_size),
     paged AS (
         SELECT *, if(has_data, greatest((total + size - 1) // size, 1), 0) AS total_pages,
                greatest(least(wanted, total_pages), 1) AS shown
         FROM counted)
SELECT request_id, total IS NOT NULL AS "valid", has_data,
       CASE WHEN NOT has_data THEN 'No leads generated yet.' WHEN total = 0 THEN 'No matching leads found.' END
           AS message,
       total, shown AS page, size AS page_size, total_pages,
       if(total = 0, 0, (shown - 1) * size + 1) AS first_row, least(shown * size, total) AS last_row
FROM lead_requests LEFT JOIN paged USING (request_id)
"""

SERVE_LEAD_PAGES = f"""
WITH matches AS (
    SELECT request_id, l.*, coalesce(lower(sort_order) = 'asc', false) AS up,
           lower(CASE sort_by WHEN 'business_name' THEN business_name WHEN 'phone' THEN phone WHEN 'email' THEN email
                              WHEN 'website' THEN website WHEN 'priority' THEN l.priority END) AS text_key,
           CASE WHEN sort_by = 'contact_completeness' THEN contact_completeness
                WHEN text_key IS NULL THEN lead_score END AS number_key
    FROM ({FILTER_LEADS}) JOIN ({LOAD_SAVED_LEADS}) l USING (seq) JOIN lead_requests USING (request_id))
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(up, text_key, NULL), if(up, number_key, NULL), text_key DESC, number_key DESC, id
       ) AS sort_position,
       page, id, {_DETAIL_COLUMNS_SQL}
FROM matches JOIN ({PAGE_METADATA}) USING (request_id)
QUALIFY sort_position BETWEEN first_row AND last_row
"""

LOOKUP_LEADS = f"""
SELECT request_id, opened_position AS id, seq IS NOT NULL AS found, seq, {_DETAIL_COLUMNS_SQL}
FROM (SELECT request_id, opened_position FROM lead_requests WHERE opened_position IS NOT NULL)
LEFT JOIN ({LOAD_SAVED_LEADS}) l ON l.id = opened_position
"""
