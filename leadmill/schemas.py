"""Column groups and input table schemas."""

SOCIAL_NETWORKS = ("instagram", "facebook", "linkedin")
LISTING_COLUMNS = ("business_name", "phone", "website", "address")
SITE_COLUMNS = ("email", *SOCIAL_NETWORKS)
CONTACT_COLUMNS = (*LISTING_COLUMNS, *SOCIAL_NETWORKS, "email", "city")

# `spin` is the label of the run that collected a lead, and `scraped_at` is that run's start time.
LEAD_COLUMNS = (*CONTACT_COLUMNS, "spin", "scraped_at")
JOB_TAG_COLUMNS = ("business_type", "country")
TEXT_COLUMNS = (*LEAD_COLUMNS, *JOB_TAG_COLUMNS)

FLAG_COLUMNS = ("has_website", "has_email", "has_social_media")
SCORE_METRIC_COLUMNS = ("contact_completeness", "lead_score", "priority")
SCORED_COLUMNS = (*TEXT_COLUMNS, *FLAG_COLUMNS, *SCORE_METRIC_COLUMNS)

PRIORITIES = ("Hot", "Warm", "Cold")

# Default run label for leads stored before run labels were introduced.
LEGACY_RUN = "Legacy Run"

# Headers of the derived columns in a scored CSV file.
SCORED_HEADERS = {
    "has_website": "Has Website",
    "has_email": "Has Email",
    "has_social_media": "Has Social Media",
    "contact_completeness": "Contact Completeness %",
    "lead_score": "Lead Score",
    "priority": "Priority",
}

# Column-to-header mapping for CRM and spreadsheet exports, in output order.
EXPORT_HEADERS = {
    "business_name": "Business Name",
    "phone": "Phone",
    "email": "Email",
    "website": "Website",
    "instagram": "Instagram",
    "facebook": "Facebook",
    "linkedin": "LinkedIn",
    "city": "City",
    "lead_score": "Lead Score",
    "priority": "Priority",
    "contact_completeness": "Contact Completeness %",
}


def text_schema(columns: tuple[str, ...]) -> str:
    """Return a DDL schema that declares each of the given columns as STRING."""
    return ", ".join(f"{name} STRING" for name in columns)


SCORED_SCHEMA = f"{text_schema((*TEXT_COLUMNS, *FLAG_COLUMNS))}, contact_completeness DOUBLE, lead_score INT, priority STRING"

_CAPTURE_FIELDS_DDL = "status INT, html STRING, fetched_at TIMESTAMP_NTZ"

INPUT_TABLES = {
    "scrape_jobs": "job_id BIGINT, business_type STRING, country STRING, max_cities INT, started_at TIMESTAMP_NTZ",
    "city_responses": (
        "response_id BIGINT, request_kind STRING, request STRING, status INT, body STRING, fetched_at TIMESTAMP_NTZ"
    ),
    "search_pages": f"page_id BIGINT, job_id BIGINT, city STRING, url STRING, final_url STRING, {_CAPTURE_FIELDS_DDL}",
    "listing_pages": f"page_id BIGINT, url STRING, final_url STRING, attempt INT, {_CAPTURE_FIELDS_DDL}",
    "site_pages": f"page_id BIGINT, url STRING, final_url STRING, {_CAPTURE_FIELDS_DDL}",
    "city_ledger": "job_id BIGINT, city STRING",
    "run_events": (
        "run_id BIGINT, event_seq BIGINT, ts TIMESTAMP_NTZ, event_type STRING, city STRING, city_index INT, "
        "total_cities INT, business_index INT, total_businesses INT, city_leads_count INT, total_leads BIGINT, "
        "message STRING"
    ),
    "raw_leads": f"seq BIGINT, {text_schema(TEXT_COLUMNS)}",
    "incoming_leads": f"seq BIGINT, job_id BIGINT, {text_schema(CONTACT_COLUMNS)}",
    "saved_leads": f"seq BIGINT, {text_schema((*LEAD_COLUMNS, *SCORE_METRIC_COLUMNS))}",
    "lead_files": "file_id BIGINT, file_path STRING, kind STRING, content STRING",
    "lead_requests": (
        "request_id BIGINT, search_term STRING, priority STRING, min_score DOUBLE, max_score DOUBLE, spin STRING, "
        "start_date STRING, end_date STRING, sort_by STRING, sort_order STRING, page INT, page_size INT, "
        "opened_position BIGINT"
    ),
}
