"""DuckDB SQL equivalents of the queries in `sites` that do not need an HTML parser."""

_LATEST_SITE_PAGES = """
FROM site_pages WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""

SCAN_PAGE_SNAPSHOTS = """
WITH fetches AS (
         SELECT 'search' AS source, url, page_id, status, fetched_at, html FROM search_pages
         UNION ALL SELECT 'listing', url, page_id, status, fetched_at, html FROM listing_pages
         UNION ALL SELECT 'site', url, page_id, status, fetched_at, html FROM site_pages),
     counts AS (SELECT source, url, count(*) AS captures, count(*) - count(html) AS failures FROM fetches GROUP BY ALL),
     latest AS (
         FROM fetches WHERE html IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT source, url, captures, failures, page_id, status, fetched_at, length(html) AS html_length
FROM counts LEFT JOIN latest USING (source, url)
"""

ARCHIVE_PAGES = f"""
SELECT url, archive_key, page_id, count(*) OVER (PARTITION BY archive_key) AS urls_with_key, sha256(html) AS html_sha256
FROM (SELECT *, regexp_replace(replace(replace(url, 'https://', ''), 'http://', ''), '[/?&]', '_', 'g') AS archive_key
      FROM ({_LATEST_SITE_PAGES}))
"""

EXTRACT_ALL_EMAILS = rf"""
SELECT DISTINCT url, email
FROM (SELECT url, unnest(regexp_extract_all(html, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}')) AS email
      FROM ({_LATEST_SITE_PAGES}))
WHERE NOT regexp_matches(lower(email), '\.(png|jpg|jpeg|webp|svg|gif)$')
"""
