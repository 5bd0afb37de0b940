"""Shared Spark helpers for identifying, annotating and sampling documents."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leadmill.llm.arrays import to_large_binary, flatten_bytes, iter_slices_by_size

# Default word definition, unless an operator overrides it: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1

_SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def non_conflicting_columns(df: DataFrame, new_columns: Sequence[str]) -> list[str]:
    """Return the column names that do not collide with `new_columns`, ignoring case."""
    reserved_names = {name.lower() for name in new_columns}
    return [name for name in df.columns if name.lower() not in reserved_names]


def pack_row_struct(df: DataFrame, exclude_columns: Sequence[str] = ()) -> Column:
    """Pack the input columns into a `row` struct so they cannot collide with intermediate columns."""
    return F.struct(*map(column, non_conflicting_columns(df, exclude_columns))).alias(
        "row"
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that sorts by id and handles null or duplicate ids. Identical rows share a key."""
    non_null_id = F.coalesce(column(id_col).cast("long"), F.lit(MAX_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(column(text_col)).alias("text_hash")
    ).alias("document")


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinite values."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def add_text_features(
    df: DataFrame,
    text: Column,
    schema: str,
    feature_fn: Callable[[pa.LargeBinaryArray], Sequence],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the feature columns defined by `schema`, replacing existing columns with the same names.

    `feature_fn` receives a batch of complete texts as UTF-8 bytes, with nulls as empty strings, and returns one
    array per column. Only the text is serialized to Python, and only once, regardless of how the result is used.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(spark_schema))

    def compute_features(texts: pa.Array) -> pa.Array:
        texts = to_large_binary(texts)
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for batch in iter_slices_by_size(
            np.diff(flatten_bytes(texts)[1]) + _ROW_OVERHEAD_BYTES, slice_bytes
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(feature_fn(texts[batch]), arrow_fields)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    features = F.inline(F.array(F.arrow_udf(compute_features, spark_schema)(text)))
    return df.select(
        *map(column, non_conflicting_columns(df, spark_schema.names)), features
    )


def clean_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one `label` per non-null `id`. Labels other than 0 and 1 are dropped, and conflicts resolve to 0."""
    renamed_df = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    )
    valid_df = renamed_df.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("id").agg(F.min("label").cast("int").alias("label"))
