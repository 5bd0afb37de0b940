"""Searching, filtering and sorting a lead list with clean text and numeric marks."""

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.frames import is_small_input
from leadmill.core.keyed import MAX_TOP_ROWS, skew_aware_join
from leadmill.core.numbering import add_row_numbers
from leadmill.core.scratch import materialize
from leadmill.functions.text import any_of
from leadmill.operators.saved import lookup_lead_ids

# The fields that a search looks in, and the columns that a list can be sorted by.
SEARCH_FIELDS = ("business_name", "phone", "email", "website", "city")
TEXT_SORT_KEYS = ("business_name", "phone", "email", "website", "priority")
NUMBER_SORT_KEYS = ("lead_score", "contact_completeness")

MIN_SCORE, MAX_SCORE = 0, 100
DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 25, 500

PATTERN_SYNTAX = re.compile(r"[\\.^$|?*+()\[{]")
# The flags make classes like \w cover all scripts, and only a line feed end a line.
PATTERN_FLAGS = "(?Ud)"

_FOLDED = {name: f"_lower_{name}" for name in (*SEARCH_FIELDS, "priority", "spin")}


def with_lowercase_columns(leads: DataFrame) -> DataFrame:
    """Add the lower-cased columns that filters test, so that many filters can share them."""
    return leads.withColumns(
        {folded: F.lower(name) for name, folded in _FOLDED.items()}
    )


def _is_valid_regex(term: str) -> bool:
    """Whether the term uses regular-expression syntax and is valid in the dialect that will run it."""
    if not PATTERN_SYNTAX.search(term):
        return False
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(term)
    except IllegalArgumentException:
        return False
    return True


def field_matches(term: str, literal: bool = False) -> dict[str, Column]:
    """For each searched field of `with_folded_text`, whether the lower-case term occurs in it.

    The term is a regular expression. One that is not valid, such as '+44', is taken as plain text.
    """
    if literal or not _is_valid_regex(term):
        return {name: F.col(_FOLDED[name]).contains(term) for name in SEARCH_FIELDS}
    return {
        name: F.col(_FOLDED[name]).rlike(PATTERN_FLAGS + term) for name in SEARCH_FIELDS
    }


@dataclass(frozen=True)
class LeadFilter:
    """Which leads to show. None and '' filter nothing, and nor does 'all' for `priority` and `spin`.

    Text ignores case, and all bounds are inclusive. Dates are 'YYYY-MM-DD' and compare as text,
    so a lead without a date fails a start date and passes an end date.
    """

    search: str | None = None
    priority: str | None = None
    min_score: float | None = None
    max_score: float | None = None
    spin: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    literal_search: bool = False

    def __post_init__(self) -> None:
        for bound in (self.min_score, self.max_score):
            if bound is not None and not MIN_SCORE <= bound <= MAX_SCORE:
                raise ValueError(
                    f"a score bound must lie between {MIN_SCORE} and {MAX_SCORE}, not at {bound}"
                )

    def condition(self) -> Column:
        """The filter as a condition on `with_folded_text`."""
        tests = []
        if self.min_score is not None:
            tests.append(F.col("lead_score") >= self.min_score)
        if self.max_score is not None:
            tests.append(F.col("lead_score") <= self.max_score)
        for name, wanted in (("priority", self.priority), ("spin", self.spin)):
            if wanted and wanted.lower() != "all":
                tests.append(F.col(_FOLDED[name]) == wanted.lower())
        if self.start_date:
            tests.append(F.substring("scraped_at", 1, 10) >= self.start_date)
        if self.end_date:
            tests.append(F.substring("scraped_at", 1, 10) <= self.end_date)
        if term := (self.search or "").strip().lower():
            tests.append(any_of(field_matches(term, self.literal_search).values()))
        return reduce(and_, tests, F.lit(True))

    def apply(self, leads: DataFrame) -> DataFrame:
        """The leads that pass."""
        return (
            with_lowercase_columns(leads)
            .where(self.condition())
            .drop(*_FOLDED.values())
        )


@dataclass(frozen=True)
class LeadSort:
    """How to order leads. An unknown column means the score, and any order but 'asc' descending."""

    by: str | None = None
    order: str | None = None

    @property
    def is_text(self) -> bool:
        """Whether the sort key is text rather than a number."""
        return self.by in TEXT_SORT_KEYS

    @property
    def ascending(self) -> bool:
        """Whether the smallest key comes first."""
        return (self.order or "").lower() == "asc"

    def key(self) -> Column:
        """The value to sort on. Text is lower-cased, so the tiers sort Cold, Hot, Warm."""
        if self.is_text:
            return F.lower(self.by)
        return F.col(self.by if self.by in NUMBER_SORT_KEYS else "lead_score")

    def columns(self) -> list[Column]:
        """The whole ordering. Ties keep the list's order in both directions."""
        return [self.key().asc() if self.ascending else self.key().desc(), F.col("seq")]


@dataclass(frozen=True)
class Page:
    """The leads on one page, which page that is, and how many leads and pages there are."""

    leads: DataFrame
    number: int
    total: int
    total_pages: int


ALL_LEADS = LeadFilter()
BEST_FIRST = LeadSort()


def sort_leads(leads: DataFrame, sort: LeadSort = BEST_FIRST) -> DataFrame:
    """Sort, and number from 1 as `sort_position`."""
    return add_row_numbers(leads, sort.columns(), "sort_position", start=1)


def browse_leads(
    leads: DataFrame, where: LeadFilter = ALL_LEADS, sort: LeadSort = BEST_FIRST
) -> DataFrame:
    """All leads that pass the filter, with their `sort_position` and their `id` in the unfiltered list."""
    matches = where.apply(leads)
    if "id" not in leads.columns:
        matches = matches if is_small_input(leads) else materialize(matches)
        matches = matches.join(lookup_lead_ids(leads, matches.select("seq")), "seq")
    return sort_leads(matches, sort)


def paginate(
    leads: DataFrame,
    where: LeadFilter = ALL_LEADS,
    sort: LeadSort = BEST_FIRST,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> Page:
    """One page of the filtered, sorted leads, with their `sort_position`. A page past the end shows the last."""
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page must be at least 1, and its size must lie between 1 and {MAX_PAGE_SIZE}"
        )
    matches = where.apply(leads)
    total = matches.count()
    total_pages = math.ceil(total / page_size) or int(not leads.isEmpty())
    page = max(min(page, total_pages), 1)
    last_row = page * page_size
    if last_row <= MAX_TOP_ROWS:
        matches = matches.orderBy(*sort.columns()).limit(last_row)
    shown = sort_leads(matches, sort).where(
        F.col("sort_position").between(last_row - page_size + 1, last_row)
    )
    return Page(shown, page, total, total_pages)


def lookup_leads(leads: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add to every row of `wanted` the lead with its `id`, and whether one was `found`."""
    # Narrowing down in stored steps lets the few wanted rows travel to the list instead of the reverse.
    places = materialize(
        lookup_lead_ids(leads, wanted.select("id")).join(
            wanted.select("id").distinct(), "id"
        )
    )
    details = skew_aware_join(wanted, leads.drop("id").join(places, "seq"), ["id"])
    return details.withColumn("found", F.col("seq").isNotNull())
