"""Helpers for reusing an expensive expression without re-evaluating it."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, even in array lambdas, which lack subexpression elimination."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for `select` so that downstream filters do not recompute them.

    Spark pushes a filter below a plain projection by inlining the projected expression, which
    would parse every page twice. A single-row generator blocks that predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
