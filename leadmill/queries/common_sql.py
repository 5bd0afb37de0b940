"""SQL fragments shared by the DuckDB reference queries. They intentionally duplicate the business rules."""

CONTACT_COLUMNS_SQL = (
    "business_name, phone, website, address, instagram, facebook, linkedin, email, city"
)
LEAD_COLUMNS_SQL = f"{CONTACT_COLUMNS_SQL}, spin, scraped_at"
TEXT_COLUMNS_SQL = f"{LEAD_COLUMNS_SQL}, business_type, country"
DERIVED_COLUMNS_SQL = "has_website, has_email, has_social_media, contact_completeness, lead_score, priority"

TIER_COUNTS_SQL = """count(*) FILTER (priority = 'Hot') AS hot_leads,
       count(*) FILTER (priority = 'Warm') AS warm_leads,
       count(*) FILTER (priority = 'Cold') AS cold_leads"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"


def trimmed(column: str) -> str:
    """Return SQL that trims Unicode whitespace from a column and replaces null with ''."""
    return f"regexp_replace(coalesce({column}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def cleaned(column: str) -> str:
    """Return SQL that replaces placeholder values with '' and trims all other values."""
    return f"CASE WHEN {column} IN ('nan', '0', '0.0', 'None') THEN '' ELSE {trimmed(column)} END"


def number(column: str) -> str:
    """Return SQL that parses a text column as a finite decimal number, defaulting to 0."""
    text = trimmed(column)
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} ELSE 0 END"


def build_select_list(transform, columns: str) -> str:
    """Build a select list that applies `transform` to each of the comma-separated columns."""
    return ", ".join(
        f"{transform(column)} AS {column}" for column in columns.split(", ")
    )


def scored(leads_sql: str) -> str:
    """Return SQL that adds the six derived columns to a query of cleaned leads."""
    return f"""
SELECT *,
       if(website <> '', 'Yes', 'No') AS has_website,
       if(email <> '', 'Yes', 'No') AS has_email,
       if(instagram || facebook || linkedin <> '', 'Yes', 'No') AS has_social_media,
       round(len([f FOR f IN [phone, website, email, instagram, facebook, linkedin] IF f <> '']) / 6 * 100, 2)
           AS contact_completeness,
       if(phone <> '', 20, 0) + if(website <> '', 20, 0) + if(email <> '', 40, 0)
           + if(instagram <> '', 10, 0) + if(facebook <> '', 5, 0) + if(linkedin <> '', 5, 0) AS lead_score,
       CASE WHEN lead_score >= 70 THEN 'Hot' WHEN lead_score >= 40 THEN 'Warm' ELSE 'Cold' END AS priority
FROM ({leads_sql})
"""


def build_scored_leads_sql(raw_leads_sql: str) -> str:
    """Build SQL that cleans, deduplicates and scores raw leads, keeping the lowest `seq` among duplicates."""
    return scored(f"""
WITH tidy AS (SELECT * REPLACE ({build_select_list(cleaned, TEXT_COLUMNS_SQL)}) FROM ({raw_leads_sql})),
     by_name AS (FROM tidy QUALIFY seq = min(seq) OVER (PARTITION BY spin, business_name)),
     by_email AS (FROM by_name QUALIFY email = '' OR seq = min(seq) OVER (PARTITION BY spin, email)),
     by_phone AS (FROM by_email QUALIFY phone = '' OR seq = min(seq) OVER (PARTITION BY spin, phone))
FROM by_phone WHERE business_name <> ''
""")
