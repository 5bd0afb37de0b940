"""CSV output for downstream tools: UTF-8, a header in every file, doubled quotes, and no trimming or other escaping."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.core.filesystem import SUCCESS_MARKER_OPTIONS, check_safe_to_overwrite
from leadmill.core.scratch import session_settings
from leadmill.functions.text import strip, to_number
from leadmill.schemas import EXPORT_HEADERS, SCORED_HEADERS, TEXT_COLUMNS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one CSV file per partition, numbered in order. Null and '' both become empty fields."""
    check_safe_to_overwrite(df.sparkSession, str(path))
    df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, emptyValue="").mode(
        "overwrite"
    ).csv(str(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, returning empty string fields as ''. The header must match the schema."""
    # With the default `charToEscapeQuoteEscaping`, the reader drops NUL characters in quoted fields.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        charToEscapeQuoteEscaping='"'
    )
    return reader.schema(schema).csv(str(path)).fillna("")


def _alias_to_headers(headers: Mapping[str, str]) -> list[Column]:
    return [F.col(name).alias(header) for name, header in headers.items()]


def write_export(leads: DataFrame, path: str) -> None:
    """Write leads with the export display headers, preserving row order."""
    write_csv(leads.select(*_alias_to_headers(EXPORT_HEADERS)), path)


def write_scored(scored_leads: DataFrame, path: str) -> None:
    """Write scored leads, preserving row order. Text columns come first, then any `extras`, then derived columns."""
    extra_columns = (
        _extra_columns(scored_leads) if "extras" in scored_leads.columns else []
    )
    # Headers may differ only by case, e.g. 'email' and 'Email'.
    with session_settings(
        scored_leads.sparkSession, {"spark.sql.caseSensitive": "true"}
    ):
        write_csv(
            scored_leads.select(
                *TEXT_COLUMNS, *extra_columns, *_alias_to_headers(SCORED_HEADERS)
            ),
            path,
        )


def _extra_columns(scored_leads: DataFrame) -> list[Column]:
    """Flatten the `extras` map into columns, skipping stale derived ones. Nulls become 0 if numeric, otherwise ''."""
    key, value = F.col("key"), F.col("value")
    is_numeric_by_key = (
        scored_leads.select(F.explode("extras"))
        .where(~key.isin(*SCORED_HEADERS.values()))
        .groupBy(key)
        .agg(F.bool_and(value.isNull() | to_number(strip(value)).isNotNull()))
    )
    return [
        F.coalesce(F.col("extras")[name], F.lit("0" if is_numeric else "")).alias(name)
        for name, is_numeric in sorted(is_numeric_by_key.collect())
    ]
