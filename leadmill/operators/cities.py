"""Extract each country's cities from captured encyclopedia API responses."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key
from leadmill.functions import html_tables
from leadmill.functions.evaluation import with_pushdown_barrier
from leadmill.functions.json_text import is_json_object, is_json_string
from leadmill.functions.markup import Tag
from leadmill.functions.text import contains_any_ignore_case, title_case

# Common page titles for a country's city list, most likely first, and the fallback search query.
PAGE_TITLE_TEMPLATES = (
    "List_of_cities_in_%s_by_population",
    "List_of_cities_and_towns_in_%s",
    "List_of_largest_cities_in_%s",
    "List_of_cities_in_%s",
)
SEARCH_QUERY_TEMPLATE = "list of cities in %s by population"
MAX_SEARCH_HITS = 5

# Header keywords that identify the city column.
CITY_HEADERS = ("city", "name", "town")

# Terms indicating that a link in the city column does not point to a city.
NON_CITY_TERMS = (
    "census",
    "population",
    "metropolitan",
    "urban agglomeration",
    "state",
    "province",
    "territory",
    "district",
    "region",
    "wikipedia",
    "citation",
    "reference",
    "list of",
    "municipal corporation",
    "capital",
    "country",
)
NAME_LENGTH_RANGE = (3, 39)
MIN_CITIES_PER_TABLE = 5

_DATA_TABLE = Tag("table").with_word("class", "wikitable")


def build_source_candidates(jobs: DataFrame) -> DataFrame:
    """Return the candidate pages and the fallback search for each country of the valid jobs, ranked by `source_rank`."""
    country_slug = F.translate(title_case(F.col("country")), " ", "_")
    sources = [
        ("parse", F.format_string(template, "in_title"))
        for template in PAGE_TITLE_TEMPLATES
    ]
    sources.append(("search", F.format_string(SEARCH_QUERY_TEMPLATE, "country")))
    ranked_sources = (
        F.struct(
            F.lit(rank).alias("source_rank"),
            F.lit(kind).alias("request_kind"),
            request.alias("request"),
        )
        for rank, (kind, request) in enumerate(sources, 1)
    )
    countries = jobs.select("country").distinct().withColumn("in_title", country_slug)
    return countries.select("country", F.inline(F.array(*ranked_sources)))


def _get_latest_responses(responses: DataFrame, request_kind: str) -> DataFrame:
    return first_row_per_key(
        responses.where(F.col("request_kind") == request_kind),
        ["request"],
        [F.desc("response_id")],
    )


def _parse_page_text(data_type: str) -> Column:
    return F.from_json("body", f"parse STRUCT<text: STRUCT<`*`: {data_type}>>")[
        "parse"
    ]["text"]["*"]


def _parse_hits(data_type: str, limit: int) -> Column:
    return F.slice(
        F.from_json("body", f"query STRUCT<search: ARRAY<{data_type}>>")["query"][
            "search"
        ],
        1,
        limit,
    )


def _extract_title(hit: Column, hit_json: Column) -> Column:
    return F.when(
        is_json_string(F.try_variant_get(hit, "$.title", "variant")),
        F.get_json_object(hit_json, "$.title"),
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode the latest response for each requested page into `html`, or an `outcome` giving the failure reason."""
    body, html = F.col("body"), F.col("html")
    failure_reason = (
        F.when(~F.col("status").eqNullSafe(200), "http_error")
        .when(~is_json_object(body), "bad_json")
        .when(F.array_contains(F.json_object_keys(body), "error"), "api_error")
    )
    page_text = F.when(
        is_json_string(_parse_page_text("VARIANT")), _parse_page_text("STRING")
    )
    return (
        _get_latest_responses(responses, "parse")
        .select(
            "request",
            "response_id",
            with_pushdown_barrier(fault=failure_reason, html=page_text),
        )
        .select(
            "request",
            "response_id",
            F.coalesce("fault", F.when(html.isNull(), "no_text").otherwise("ok")).alias(
                "outcome"
            ),
            F.when(F.col("fault").isNull(), html).alias("html"),
        )
    )


def extract_search_hits(
    responses: DataFrame, limit: int = MAX_SEARCH_HITS
) -> DataFrame:
    """Return the titles of the top `limit` hits of each search. A hit without a title leaves a gap in `hit_rank`."""
    titles = F.zip_with(
        _parse_hits("VARIANT", limit), _parse_hits("STRING", limit), _extract_title
    )
    return (
        _get_latest_responses(responses, "search")
        .where((F.col("status") == 200) & is_json_object(F.col("body")))
        .select("request", F.posexplode(titles).alias("place", "title"))
        .where(F.col("title") != "")
        .select("request", (F.col("place") + 1).alias("hit_rank"), "title")
    )


@cache
def _parse_table_structure() -> Column:
    return html_tables.outline(F.col("html"), _DATA_TABLE)


def _parse_page_tables(responses: DataFrame) -> DataFrame:
    pages = decode_pages(responses).where(F.col("outcome") == "ok")
    # Pages are cheap to shuffle but slow to parse, so use a fixed partition count rather than one based on data size.
    pages = pages.repartition(
        responses.sparkSession.sparkContext.defaultParallelism, "request"
    )
    return pages.select("request", _parse_table_structure())


def table_cells(responses: DataFrame) -> DataFrame:
    """Return one row per cell of every data table, with the cell's text and the text of its first link.

    Row and column spans are not expanded. Cells of a nested table appear in both the outer row and their own.
    """
    return html_tables.extract_table_cells(_parse_page_tables(responses), "request")


def _is_city_name(name: Column, rejected_terms: Sequence[str]) -> Column:
    return (
        F.length(name).between(*NAME_LENGTH_RANGE)
        & ~name.rlike(r"\A\p{Nd}+\z")
        & ~contains_any_ignore_case(name, rejected_terms)
    )


@cache
def _filter_city_names(rejected_terms: tuple[str, ...]) -> Column:
    return with_pushdown_barrier(
        cities=F.array_distinct(
            F.filter("names", lambda name: _is_city_name(name, rejected_terms))
        )
    )


def _find_city_tables(responses: DataFrame, rejected_terms: Sequence[str]) -> DataFrame:
    """Return the tables with at least `MIN_CITIES_PER_TABLE` distinct `cities`, which are listed in row order."""
    candidate_names = F.posexplode(
        html_tables.extract_column_link_texts(CITY_HEADERS)
    ).alias("table_no", "names")
    cities = _filter_city_names(tuple(rejected_terms))
    tables = (
        _parse_page_tables(responses)
        .select("request", candidate_names)
        .select("request", "table_no", cities)
    )
    return tables.where(F.size("cities") >= MIN_CITIES_PER_TABLE)


def _explode_cities(df: DataFrame) -> DataFrame:
    exploded = df.select("*", F.posexplode("cities").alias("place", "city"))
    return exploded.withColumn("city_rank", F.col("place") + 1)


def city_lists(
    responses: DataFrame, rejected_terms: Sequence[str] = NON_CITY_TERMS
) -> DataFrame:
    """Return the cities from the first table on each page that has enough of them. Tables are never combined."""
    first_tables = first_row_per_key(
        _find_city_tables(responses, rejected_terms), ["request"], ["table_no"]
    )
    return _explode_cities(first_tables).select(
        "request", "city_rank", "city", "table_no"
    )


def resolve_cities(
    jobs: DataFrame,
    responses: DataFrame,
    rejected_terms: Sequence[str] = NON_CITY_TERMS,
) -> DataFrame:
    """Return the cities for each country of the valid jobs, taken from the first candidate page with a city list.

    Guessed titles take precedence over search hits. If no list is found, the country name is used as the only city.
    """
    is_guess = F.col("request_kind") == "parse"
    has_city_list = F.col("cities").isNotNull()
    hits = extract_search_hits(responses).withColumn("request_kind", F.lit("search"))
    pages = build_source_candidates(jobs).join(
        hits, ["request_kind", "request"], "left"
    )
    pages = pages.withColumn(
        "request", F.when(is_guess, F.col("request")).otherwise(F.col("title"))
    )
    tables = pages.join(_find_city_tables(responses, rejected_terms), "request", "left")
    best_sources = first_row_per_key(
        tables,
        ["country"],
        [has_city_list.desc(), "source_rank", "hit_rank", "table_no"],
    ).select(
        "country",
        F.coalesce("cities", F.array("country")).alias("cities"),
        F.when(~has_city_list, "country")
        .when(is_guess, "guess")
        .otherwise("search")
        .alias("source"),
        F.when(has_city_list, F.col("request")).alias("source_page"),
    )
    return _explode_cities(best_sources).select(
        "country", "city_rank", "city", "source", "source_page"
    )
