"""Parse lead CSV files from a landing directory, where headers vary between schema versions.

The input DataFrame has `file_id` (arrival order), `file_path`, `kind` ('raw' or 'scored') and
`content`. Each file is accepted or rejected as a whole, and parsing it needs no shuffle. If the input
has a `part` column (see `lead_folders.read_folder`), a file may span several rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import materialize
from leadmill.functions.delimited import (
    extract_first_record,
    is_well_formed_csv,
    raw_fields,
    records,
    unquote,
)
from leadmill.functions.evaluation import with_pushdown_barrier, let
from leadmill.functions.text import null_to_empty, strip, to_number
from leadmill.operators.saved import repair_leads
from leadmill.schemas import LEAD_COLUMNS, LEGACY_RUN, SCORED_HEADERS, TEXT_COLUMNS

# Null markers commonly written by spreadsheets and scripts.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Defaults for columns missing from a file's header; any other missing column is null.
_MISSING_COLUMN_DEFAULTS = {"spin": LEGACY_RUN, "scraped_at": ""}


def parse_files(files: DataFrame) -> DataFrame:
    """Add each file's `status` ('ok', 'no_leads' or 'malformed'), its `header` names and the text of its `records`.

    Every part gets the file-level status and header, plus its record offset in `records_before`.
    """
    if "part" not in files.columns:
        return _parse_csv_text(files, F.col("content")).withColumn(
            "records_before", F.lit(0)
        )

    first_records = files.select(
        "file_id", "part", extract_first_record(F.col("content")).alias("line")
    ).where(F.col("line") != "")
    headers = materialize(
        first_records.groupBy("file_id").agg(
            F.min(F.struct("part", "line")).alias("first")
        )
    )
    content_with_header = F.concat(F.lit("\n"), "first.line", F.lit("\r\n"), "content")
    text = F.when(F.col("part") > F.col("first.part"), content_with_header).otherwise(
        F.col("content")
    )
    if "ends_in_quotes" in files.columns:
        # These files are already known to be malformed, so parse a minimal malformed string instead of their parts.
        text = F.when(F.col("ends_in_quotes"), '"').otherwise(text)
    parsed = _parse_csv_text(skew_aware_join(files, headers, ["file_id"]), text).drop(
        "first"
    )

    file_window = Window.partitionBy("file_id")
    record_count = F.size("records")
    is_malformed, is_ok = (
        F.bool_or(F.col("status") == status).over(file_window)
        for status in ("malformed", "ok")
    )
    statuses = parsed.select(
        "file_id",
        "part",
        F.when(is_malformed, "malformed")
        .when(is_ok, "ok")
        .otherwise("no_leads")
        .alias("verdict"),
        (F.sum(record_count).over(file_window.orderBy("part")) - record_count).alias(
            "records_before"
        ),
    )
    # Reparsing the parts after the join is cheaper than also shuffling their records.
    files_with_status = files.join(
        materialize(statuses.join(headers, "file_id", "left")), ["file_id", "part"]
    )
    return (
        _parse_csv_text(files_with_status, text)
        .withColumn("status", F.col("verdict"))
        .drop("first", "verdict")
    )


def _parse_csv_text(files: DataFrame, text: Column) -> DataFrame:
    lines = F.col("lines")
    header = raw_fields(null_to_empty(F.get(lines, 0)))
    status = (
        F.when(~is_well_formed_csv(text, F.size(header)), "malformed")
        .when(F.size(lines) > 1, "ok")
        .otherwise("no_leads")
    )
    parsed_columns = with_pushdown_barrier(
        status=status,
        header=F.transform(header, unquote),
        records=F.slice(lines, 2, F.size(lines)),
    )
    return files.withColumn("lines", records(text)).select(
        *files.columns, parsed_columns
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return each file's status and, for 'ok' files, the record count and missing lead columns."""
    is_ok = (F.col("status") == "ok") & (F.size("records") > 0)
    record_count = F.when(is_ok, F.size("records")).otherwise(0).cast("bigint")
    missing_columns = F.when(
        is_ok, F.array_join(F.array_except(F.lit(list(LEAD_COLUMNS)), "header"), ",")
    )
    if "part" in parsed.columns:
        by_file = parsed.groupBy("file_id", "kind", "status")
        return by_file.agg(
            F.sum(record_count).alias("records"),
            F.max(missing_columns).alias("missing_columns"),
        )
    return parsed.select(
        "file_id",
        "kind",
        "status",
        record_count.alias("records"),
        missing_columns.alias("missing_columns"),
    )


def get_malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the content, by `part`, of files with an unclosed quote or a record with more fields than the header."""
    part = F.col("part") if "part" in parsed.columns else F.lit(1).alias("part")
    digest = F.sha2("content", 256).alias("content_sha256")
    return parsed.where(F.col("status") == "malformed").select(
        "file_id", "file_path", "kind", part, digest, "content"
    )


def _filter_valid_files(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where((F.col("kind") == kind) & (F.col("status") == "ok"))


def _parse_field(field: Column, null_values: Sequence[str]) -> Column:
    return let(unquote(field), lambda text: F.when(~text.isin(*null_values), text))


def _extra_column_names() -> Column:
    return F.array_except("header", F.lit(list(TEXT_COLUMNS)))


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the header, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def _row_no() -> Column:
    return (F.col("records_before") + F.col("index") + 1).cast("bigint").alias("row_no")


def _explode_records(
    files: DataFrame, headers: Mapping[str, str], null_values: Sequence[str]
) -> DataFrame:
    """Return one row per record: `file_id`, a one-based `row_no`, a column per `headers` key, and the `extras` map."""

    def parse_fields_at(indices_col: str) -> Column:
        return F.transform(
            indices_col, lambda index: _parse_field(F.get("fields", index), null_values)
        )

    def build_column(index: int, name: str) -> Column:
        return (
            F.when(F.col("places")[index] < 0, _MISSING_COLUMN_DEFAULTS.get(name))
            .otherwise(F.col("values")[index])
            .alias(name)
        )

    header_layout = {
        "places": F.transform(F.lit(list(headers.values())), _header_index),
        "extra_names": _extra_column_names(),
        "extra_places": F.transform(_extra_column_names(), _header_index),
    }
    return (
        files.withColumns(header_layout)
        .select(
            "file_id",
            "records_before",
            *header_layout,
            F.posexplode("records").alias("index", "record"),
        )
        .withColumn("fields", raw_fields(F.col("record")))
        .withColumn("values", parse_fields_at("places"))
        .select(
            "file_id",
            _row_no(),
            *(build_column(index, name) for index, name in enumerate(headers)),
            F.map_from_arrays("extra_names", parse_fields_at("extra_places")).alias(
                "extras"
            ),
        )
    )


def extract_raw_records(
    parsed: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Extract leads from valid raw files as uncleaned strings, mapped by header name. Other columns go in `extras`."""
    return _explode_records(
        _filter_valid_files(parsed, "raw"),
        {name: name for name in TEXT_COLUMNS},
        null_values,
    )


def extract_scored_records(
    parsed: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Extract leads from valid scored files, cleaned for reporting, with a zero-based `id` within each file."""
    headers = {name: name for name in LEAD_COLUMNS} | SCORED_HEADERS
    leads = repair_leads(
        _explode_records(_filter_valid_files(parsed, "scored"), headers, null_values)
    )
    return leads.select("file_id", (F.col("row_no") - 1).alias("id"), *headers)


def extract_extra_cells(
    parsed: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Unpivot the extra columns of raw files to one row per record and column, filling nulls.

    Types are inferred per file: a column is numeric if all its non-null values are numbers. Numeric columns
    populate `number_value` (0 for nulls); all others populate `text_value` ('' for nulls).
    """
    values = F.transform(
        "records",
        lambda fields: _parse_field(F.get(fields, F.col("place")), null_values),
    )
    is_numeric = F.forall(
        "values", lambda value: value.isNull() | to_number(strip(value)).isNotNull()
    )
    extras_df = (
        _filter_valid_files(parsed, "raw")
        .where((F.size(_extra_column_names()) > 0) & (F.size("records") > 0))
        .withColumn("records", F.transform("records", raw_fields))
        .withColumn("column_name", F.explode(_extra_column_names()))
        .withColumn("place", _header_index(F.col("column_name")))
        .select("file_id", "records_before", "column_name", values.alias("values"))
        .withColumn("is_numeric", is_numeric)
    )
    if "part" in parsed.columns:
        join_keys = ["file_id", "column_name"]
        extras_df = materialize(extras_df)
        column_types = extras_df.groupBy(*join_keys).agg(
            F.bool_and("is_numeric").alias("is_numeric")
        )
        extras_df = skew_aware_join(
            extras_df.drop("is_numeric"), column_types, join_keys
        )
    return extras_df.select(
        "*", F.posexplode_outer("values").alias("index", "value")
    ).select(
        "file_id",
        _row_no(),
        "column_name",
        F.when(
            F.col("is_numeric"), F.zeroifnull(to_number(strip(F.col("value"))))
        ).alias("number_value"),
        F.when(~F.col("is_numeric"), null_to_empty("value")).alias("text_value"),
    )
