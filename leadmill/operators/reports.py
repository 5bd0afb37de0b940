"""Dashboard metrics: headline statistics, three charts and the list of runs.

Every metric is derived from partial aggregates (counts and sums). These can be merged, so the same
code handles a table in one pass and a stream one micro-batch at a time.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.numbering import add_row_numbers
from leadmill.functions.exact import decompose_decimal, exact_rounded_mean
from leadmill.functions.text import plain_number_length
from leadmill.schemas import EXPORT_HEADERS, PRIORITIES

# Bins of the two histograms. Both bounds are inclusive, and a value between two bins is not counted.
SCORE_RANGES = ((0, 20), (21, 40), (41, 60), (61, 80), (81, 100))
COMPLETENESS_RANGES = ((0, 25), (26, 50), (51, 75), (76, 100))

NO_LEADS = "No leads generated yet."

# A spreadsheet column's width is the length of its longest value plus padding, clamped to these limits.
COLUMN_PADDING = 2
MIN_COLUMN_WIDTH = 10
MAX_COLUMN_WIDTH = 50

_MEAN_COLUMNS = {"avg_score": "lead_score", "avg_completeness": "contact_completeness"}
_EXPONENT_COLUMNS = [f"{name}_exponent" for name in _MEAN_COLUMNS.values()]
_SUM_COLUMNS = [f"{name}_sum" for name in _MEAN_COLUMNS.values()]


class _ChartBar(NamedTuple):
    chart: str
    label: str
    ord: int
    counter: str
    condition: Column


def _iter_chart_bars() -> Iterator[_ChartBar]:
    for position, tier in enumerate(PRIORITIES, 1):
        yield _ChartBar(
            "priority",
            tier,
            position,
            f"{tier.lower()}_leads",
            F.col("priority") == tier,
        )
    histograms = (
        ("score", "lead_score", SCORE_RANGES, ""),
        ("completeness", "contact_completeness", COMPLETENESS_RANGES, "%"),
    )
    for chart, column, ranges, unit in histograms:
        for position, (low, high) in enumerate(ranges, 1):
            yield _ChartBar(
                chart,
                f"{low}-{high}{unit}",
                position,
                f"{chart}_to_{high}",
                F.col(column).between(low, high),
            )


@cache
def _counts() -> dict[str, Column]:
    return {
        "total_leads": F.count("*"),
        **{bar.counter: F.count_if(bar.condition) for bar in _iter_chart_bars()},
    }


@cache
def _partial_aggregate_columns() -> (
    tuple[dict[str, Column], list[Column], list[Column]]
):
    """Return the scores decomposed into digits and exponents, the exponent grouping keys, and the aggregates."""
    score_columns = _MEAN_COLUMNS.values()
    exponents = [
        F.col(f"{name}_parts.exponent").alias(f"{name}_exponent")
        for name in score_columns
    ]
    sums = [
        F.sum(F.col(f"{name}_parts.digits").cast("decimal(28,0)")).alias(f"{name}_sum")
        for name in score_columns
    ]
    counts = [count.alias(name) for name, count in _counts().items()]
    return (
        {f"{name}_parts": decompose_decimal(F.col(name)) for name in score_columns},
        exponents,
        counts + sums,
    )


def compute_partial_aggregates(leads: DataFrame, *keys: str) -> DataFrame:
    """Compute the counts and sums for all metrics, grouped by `keys` and the scores' exponents, which rarely differ."""
    parts, exponents, aggregates = _partial_aggregate_columns()
    return leads.withColumns(parts).groupBy(*keys, *exponents).agg(*aggregates)


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates across keys, keeping only the grouping by exponent."""
    return partial_aggregates.groupBy(*_EXPONENT_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in (*_counts(), *_SUM_COLUMNS))
    )


@cache
def _summary_columns() -> list[Column]:
    counts = (F.zeroifnull(F.sum(name)).alias(name) for name in _counts())
    sums = (
        F.collect_list(F.struct(*pair)).alias(name)
        for name, pair in zip(_MEAN_COLUMNS, zip(_SUM_COLUMNS, _EXPONENT_COLUMNS))
    )
    return [*counts, *sums]


def _finalize_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Reduce unkeyed partial aggregates to one row of counts and means."""
    means = {
        name: exact_rounded_mean(F.col(name), F.col("total_leads"))
        for name in _MEAN_COLUMNS
    }
    return partial_aggregates.agg(*_summary_columns()).withColumns(means)


def compute_lead_stats(leads: DataFrame) -> DataFrame:
    """Return one row with the total, tier counts and mean scores, or zeros and a message if there are no leads."""
    has_data = F.col("total_leads") > 0
    return _finalize_aggregates(compute_partial_aggregates(leads)).select(
        has_data.alias("has_data"),
        F.when(~has_data, NO_LEADS).alias("message"),
        "total_leads",
        "hot_leads",
        "warm_leads",
        "cold_leads",
        *_MEAN_COLUMNS,
    )


def _metric_struct(section: str, label: str, position: int, amount: Column) -> Column:
    dimensions = (
        F.lit(section).alias("section"),
        F.lit(label).alias("label"),
        F.lit(position).alias("ord"),
    )
    return F.struct(*dimensions, amount.alias("amount"))


@cache
def _chart_metrics() -> list[Column]:
    return [
        _metric_struct(bar.chart, bar.label, bar.ord, F.col(bar.counter))
        for bar in _iter_chart_bars()
    ]


def compute_lead_charts(leads: DataFrame) -> DataFrame:
    """Return the lead count for each of the twelve bars in the three charts, including empty bars."""
    counts = leads.agg(*(count.alias(name) for name, count in _counts().items()))
    return counts.select(
        F.inline(F.array(*_chart_metrics())).alias("chart", "label", "ord", "leads")
    )


def get_distinct_runs(leads: DataFrame) -> DataFrame:
    """Return the distinct non-empty run labels with their `sort_position`."""
    return add_row_numbers(
        leads.select("spin").distinct().where(F.col("spin") != ""),
        ["spin"],
        "sort_position",
        start=1,
    )


def headline_figures(partial_aggregates: DataFrame) -> DataFrame:
    """Turn unkeyed partial aggregates into statistic and chart rows of `section`, `label`, `ord` and `amount`."""
    stats = [
        _metric_struct("stats", name, position, F.col(name))
        for position, name in enumerate(["total_leads", *_MEAN_COLUMNS], 1)
    ]
    return _finalize_aggregates(partial_aggregates).select(
        F.inline(F.array(*stats, *_chart_metrics()))
    )


def dashboard_figures(run_aggregates: DataFrame) -> DataFrame:
    """Return the `headline_figures` plus one row per run, from materialized partial aggregates keyed by `spin`."""
    lead_counts = (
        run_aggregates.where(F.col("spin") != "")
        .groupBy("spin")
        .agg(F.sum("total_leads").alias("leads"))
    )
    runs = add_row_numbers(lead_counts, ["spin"], "ord", start=1)
    return headline_figures(merge_partial_aggregates(run_aggregates)).union(
        runs.select(F.lit("runs"), "spin", "ord", "leads")
    )


def compute_column_widths(leads: DataFrame) -> DataFrame:
    """Return each export column's maximum header or value length as `longest`, and its spreadsheet `width`."""
    dtypes = dict(leads.dtypes)

    def profile_column(position: int, name: str, header: str) -> Column:
        length = (
            plain_number_length(F.col(name))
            if dtypes[name] == "double"
            else F.length(name)
        )
        max_length = F.greatest(F.max(length), F.lit(len(header)))
        return F.struct(
            F.lit(header).alias("header"),
            F.lit(position).alias("ord"),
            max_length.alias("longest"),
        )

    profiles = F.array(
        *(
            profile_column(position, *column)
            for position, column in enumerate(EXPORT_HEADERS.items(), 1)
        )
    )
    width = F.least(
        F.greatest(F.col("longest") + COLUMN_PADDING, F.lit(MIN_COLUMN_WIDTH)),
        F.lit(MAX_COLUMN_WIDTH),
    )
    return (
        leads.agg(profiles.alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("width", width)
    )
