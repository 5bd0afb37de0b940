"""Batch evaluation of a table of saved dashboard requests.

A request is a set of query parameters. Joining requests to leads directly would be a cross join that
compiles a search pattern per pair. Instead, a bounded batch of requests is turned into literal
predicates that share a single scan of the leads. For larger tables, search terms are looked up by
n-gram, and requests are joined on the terms and runs they specify (`request_joins`). Only requests
that specify neither, and so tend to match many leads, need additional scans.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadmill.core.frames import create_empty_df
from leadmill.core.keyed import MAX_TOP_ROWS, top_n_per_key
from leadmill.core.numbering import add_row_numbers_per_key
from leadmill.core.scratch import materialize, create_scratch_dir
from leadmill.functions.text import trimmed
from leadmill.operators.browse import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    MAX_SCORE,
    MIN_SCORE,
    PATTERN_FLAGS,
    LeadFilter,
    LeadSort,
    field_matches,
    with_lowercase_columns,
)
from leadmill.operators.reports import NO_LEADS
from leadmill.operators.request_joins import (
    join_requests,
    requested_sort_keys,
    with_join_keys,
)
from leadmill.operators.saved import lookup_lead_ids
from leadmill.operators.screening import (
    SearchFields,
    find_indexed_matches,
    matched_fields,
    find_matching_texts,
    with_literals,
)

REQUESTS_PER_SCAN = 64
NO_MATCHES = "No matching leads found."

# Requests use different sort keys, so each populates one of three sort columns and leaves the others null.
_SORT_COLUMNS = {"text_up": "string", "text_down": "string", "number": "double"}
_PAGE = ("request_id", "first_row", "last_row")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an `error` column with each request's first validation error, or null if it is valid."""
    error = (
        F.when(
            ~F.col("min_score").between(MIN_SCORE, MAX_SCORE),
            "Minimum score is out of range",
        )
        .when(
            ~F.col("max_score").between(MIN_SCORE, MAX_SCORE),
            "Maximum score is out of range",
        )
        .when(F.col("page") < 1, "Page must be at least 1")
        .when(
            ~F.col("page_size").between(1, MAX_PAGE_SIZE), "Page size is out of range"
        )
    )
    return requests.withColumn("error", error)


def refused_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their `error`."""
    return validate_requests(requests).where(F.col("error").isNotNull())


def _process_in_batches(
    parameters: DataFrame,
    process_batch: Callable[[Sequence[Row]], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `process_batch` to the parameter rows and combine the results, with only one batch per query plan."""
    spark = parameters.sparkSession
    head_rows = parameters.take(REQUESTS_PER_SCAN + 1)
    if len(head_rows) <= REQUESTS_PER_SCAN:
        return process_batch(head_rows) if head_rows else create_empty_df(spark, schema)
    output_dir = create_scratch_dir(spark)
    rows = parameters.toLocalIterator()
    while group := list(islice(rows, REQUESTS_PER_SCAN)):
        process_batch(group).write.mode("append").parquet(output_dir)
    return spark.read.schema(schema).parquet(output_dir)


def _scan_or_join(
    leads: DataFrame,
    requests: DataFrame,
    process_batch: Callable[[Sequence[Row]], DataFrame],
    process_joined: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Evaluate the requests in a single scan if they fit in one batch.

    Otherwise `process_joined` receives the `join_requests` output for the joinable requests, and the rest are
    scanned in batches.
    """
    if len(head_rows := requests.take(REQUESTS_PER_SCAN + 1)) <= REQUESTS_PER_SCAN:
        return (
            process_batch(head_rows)
            if head_rows
            else create_empty_df(requests.sparkSession, schema)
        )
    keyed_requests = materialize(with_join_keys(requests))
    scan_results = _process_in_batches(
        keyed_requests.where("NOT is_joinable"), process_batch, schema
    )
    return scan_results.union(
        process_joined(join_requests(leads, keyed_requests.where("is_joinable")))
    )


def _fan_out(leads: DataFrame, matches: Iterable[Column]) -> DataFrame:
    """Evaluate the expressions on every lead and return one (`seq`, `match`) row per non-null result."""
    exploded = with_lowercase_columns(leads).select(
        "seq", F.explode(F.array(*matches)).alias("match")
    )
    return exploded.where(F.col("match").isNotNull())


def _request_condition(request: Row) -> Column:
    fields = (
        "search_term",
        "priority",
        "min_score",
        "max_score",
        "spin",
        "start_date",
        "end_date",
    )
    return LeadFilter(*(request[name] for name in fields)).condition()


def _bigint_literal(number: int) -> Column:
    return F.lit(number).cast("bigint")


def _get_search_terms(requests: DataFrame) -> DataFrame:
    return (
        requests.select(F.lower(trimmed("search_term")).alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def search_matches(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per distinct search `term` and matching lead, with the comma-separated `matched_fields`."""

    def build_match_struct(term: str) -> Column:
        fields = F.concat_ws(
            ",",
            *(F.when(is_match, name) for name, is_match in field_matches(term).items()),
        )
        return F.struct(F.lit(term).alias("term"), fields.alias("matched_fields"))

    def process_batch(group: Sequence[Row]) -> DataFrame:
        candidates = _fan_out(
            leads, (build_match_struct(row.term) for row in group)
        ).select("match.term", "seq", "match.matched_fields")
        return candidates.where(F.col("matched_fields") != "")

    terms = _get_search_terms(requests)
    if 0 < len(head_rows := terms.take(REQUESTS_PER_SCAN + 1)) <= REQUESTS_PER_SCAN:
        return process_batch(head_rows)
    terms = materialize(with_literals(terms))
    is_indexed = F.col("literals").isNotNull()
    scan_results = _process_in_batches(
        terms.where(~is_indexed),
        process_batch,
        "term STRING, seq BIGINT, matched_fields STRING",
    )
    return scan_results.union(find_indexed_matches(leads, terms.where(is_indexed)))


def search_index(index: SearchFields, requests: DataFrame) -> DataFrame:
    """Compute `search_matches` from an index alone. Patterns with no required literal scan its distinct texts."""

    def process_batch(group: Sequence[Row]) -> DataFrame:
        matching_terms = (
            F.when(F.col("text").rlike(PATTERN_FLAGS + row.term), row.term)
            for row in group
        )
        return index.all_texts().select(
            F.explode(F.array_compact(F.array(*matching_terms))).alias("term"), "text"
        )

    terms = materialize(with_literals(_get_search_terms(requests)))
    is_indexed = F.col("literals").isNotNull()
    scan_results = _process_in_batches(
        terms.where(~is_indexed), process_batch, "term STRING, text STRING"
    )
    return matched_fields(
        index, scan_results.union(find_matching_texts(index, terms.where(is_indexed)))
    )


def find_matching_leads(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return, for each valid request, the `seq` of every lead that passes all of its filters."""

    def process_batch(group: Sequence[Row]) -> DataFrame:
        matches = (
            F.when(_request_condition(request), _bigint_literal(request.request_id))
            for request in group
        )
        return _fan_out(leads, matches).select(
            F.col("match").alias("request_id"), "seq"
        )

    def process_joined(joined: DataFrame) -> DataFrame:
        return joined.select("request.request_id", "seq")

    valid_requests = validate_requests(requests).where(F.col("error").isNull())
    return _scan_or_join(
        leads,
        valid_requests,
        process_batch,
        process_joined,
        "request_id BIGINT, seq BIGINT",
    )


def page_metadata(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's match count, page count, current page and row range, or nulls if it is not `valid`.

    A page number past the end is clamped to the last page.
    """
    totals = (
        find_matching_leads(leads, requests)
        .groupBy("request_id")
        .agg(F.count("*").alias("total"))
    )
    has_data = F.lit(not leads.isEmpty())
    total = F.zeroifnull("total")
    page_size = F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE))
    total_pages = F.greatest(F.ceil(total / page_size), F.lit(1))
    page = F.least(F.coalesce("page", F.lit(1)), total_pages)
    metadata_columns = {
        "has_data": has_data,
        "message": F.when(~has_data, NO_LEADS).when(total == 0, NO_MATCHES),
        "total": total,
        "page": page,
        "page_size": page_size,
        "total_pages": F.when(has_data, total_pages).otherwise(0),
        "first_row": F.least((page - 1) * page_size + 1, total),
        "last_row": F.least(page * page_size, total),
    }
    is_valid = F.col("error").isNull()
    return (
        validate_requests(requests)
        .join(totals, "request_id", "left")
        .select(
            "request_id",
            is_valid.alias("valid"),
            *(
                F.when(is_valid, value).alias(name)
                for name, value in metadata_columns.items()
            ),
        )
    )


def _page_candidate(request: Row) -> Column:
    """Build a struct of the request's row range and the lead's sort keys, or null if the lead is filtered out."""
    sort = LeadSort(request.sort_by, request.sort_order)
    if sort.is_text:
        active_key = {"text_up" if sort.ascending else "text_down": sort.key()}
    else:
        active_key = {"number": sort.key() if sort.ascending else -sort.key()}
    sort_keys = (
        active_key.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _SORT_COLUMNS.items()
    )
    page_columns = (_bigint_literal(request[name]).alias(name) for name in _PAGE)
    return F.when(_request_condition(request), F.struct(*page_columns, *sort_keys))


def _select_page_rows(candidates: DataFrame, last_row: int | None) -> DataFrame:
    """Return `request_id`, `sort_position` and `seq` for the candidates on their request's page.

    Shallow pages, which end at or before `last_row`, need only each task's top rows. Others need a distributed sort.
    """
    order = ["text_up", F.desc("text_down"), "number", "seq"]
    position = F.col("sort_position")
    if last_row is None:
        ranked = add_row_numbers_per_key(
            candidates, "request_id", order, "sort_position"
        )
    else:
        ranked = top_n_per_key(
            candidates, ["request_id"], order, last_row, "sort_position"
        )
    page_rows = ranked.where(position.between(F.col("first_row"), F.col("last_row")))
    return page_rows.select("request_id", position.cast("bigint"), "seq")


def _paginate_by_scan(leads: DataFrame, group: Sequence[Row]) -> DataFrame:
    def build_candidates(requests: Sequence[Row]) -> DataFrame:
        return _fan_out(leads, map(_page_candidate, requests)).select("seq", "match.*")

    pages = []
    if shallow_requests := [
        request for request in group if request.last_row <= MAX_TOP_ROWS
    ]:
        pages.append(
            _select_page_rows(
                build_candidates(shallow_requests),
                max(request.last_row for request in shallow_requests),
            )
        )
    if deep_requests := [
        request for request in group if request.last_row > MAX_TOP_ROWS
    ]:
        pages.append(_select_page_rows(build_candidates(deep_requests), None))
    return reduce(DataFrame.union, pages)


def _paginate_by_join(joined: DataFrame) -> DataFrame:
    candidates = materialize(
        joined.select(
            "seq", *(f"request.{name}" for name in _PAGE), *requested_sort_keys()
        )
    )
    is_deep = F.col("last_row") > MAX_TOP_ROWS
    return _select_page_rows(candidates.where(~is_deep), MAX_TOP_ROWS).union(
        _select_page_rows(candidates.where(is_deep), None)
    )


def serve_pages(
    leads: DataFrame, requests: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the leads on each request's page, with `sort_position`, `id`, `page`, `total` and `total_pages`.

    `metadata` is the materialized result of `page_metadata`.
    """
    row_ranges = metadata.where(F.col("total") > 0).select(
        "request_id", "first_row", "last_row"
    )
    paged_requests = requests.join(row_ranges, "request_id")
    schema = "request_id BIGINT, sort_position BIGINT, seq BIGINT"
    page_rows = materialize(
        _scan_or_join(
            leads,
            paged_requests,
            partial(_paginate_by_scan, leads),
            _paginate_by_join,
            schema,
        )
    )
    pagination = metadata.select("request_id", "page", "total", "total_pages")
    enriched_rows = materialize(
        page_rows.join(lookup_lead_ids(leads, page_rows.select("seq")), "seq").join(
            pagination, "request_id"
        )
    )
    return leads.drop("id").join(enriched_rows, "seq")
