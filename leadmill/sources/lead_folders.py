"""Load CSV files from a landing directory, splitting large files into multiple rows for parallel processing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.core.filesystem import exists
from leadmill.core.frames import create_empty_df
from leadmill.core.numbering import add_row_numbers
from leadmill.core.scratch import Scratch, materialize
from leadmill.functions.delimited import (
    BYTE_ORDER_MARK,
    ends_in_quotes,
    extract_record_continuation,
)
from leadmill.schemas import INPUT_TABLES

WHOLE_FILE_BYTES = 1 << 20
LINES_PER_PART = 2048

_CSV_FILES = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}


def read_folder(spark: SparkSession, folder: str, kind: str = "raw") -> DataFrame:
    """Recursively load the CSV files under `folder`, numbered by modification time and path.

    If any file is large, the result also has `part` and `ends_in_quotes` columns. Each part holds complete
    records, and concatenating a file's parts in order reproduces its content. A file with `ends_in_quotes`
    set is always malformed, and its parts are split on line boundaries instead of record boundaries.
    """
    if not exists(spark, str(folder)):
        return create_empty_df(spark, INPUT_TABLES["lead_files"])
    path = F.col("_metadata.file_path").alias("uri")
    size = F.col("_metadata.file_size").alias("size")
    binary_files = spark.read.load(str(folder), "binaryFile", **_CSV_FILES).select(
        "*", path, size
    )
    file_listing = add_row_numbers(
        binary_files.drop("content"), ["modificationTime", "path"], "file_id", start=1
    )
    file_columns = F.col("path").alias("file_path"), F.lit(kind).alias("kind")
    file_listing = materialize(
        file_listing.select("uri", "size", "file_id", *file_columns)
    )

    is_large = F.col("size") > WHOLE_FILE_BYTES
    text = F.make_valid_utf8(F.col("content").cast("string"))
    contents = binary_files.where(F.col("length") <= WHOLE_FILE_BYTES).select(
        "uri", text.alias("content")
    )
    if not file_listing.where(is_large).isEmpty():
        lines = spark.read.text(str(folder), lineSep="\n", **_CSV_FILES)
        lines = lines.select(
            "value", path, size, F.col("_metadata.file_block_start").alias("split")
        ).where(is_large)
        contents = contents.withColumns(
            {"part": F.lit(1), "ends_in_quotes": F.lit(False)}
        )
        contents = contents.unionByName(_parts(lines))
    return file_listing.join(contents, "uri").drop("uri", "size")


def _parts(lines: DataFrame) -> DataFrame:
    """Group lines into chunks. If a chunk starts inside quotes, move the rest of that record to the previous part."""
    chunk_keys = ["uri", "split", "chunk"]
    text = F.col("text")
    numbered_lines = lines.withColumn("line", F.monotonically_increasing_id())
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    chunks = numbered_lines.groupBy(
        "uri", "size", "split", F.expr(f"line div {LINES_PER_PART}").alias("chunk")
    ).agg(
        F.make_valid_utf8(
            F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
        ).alias("text"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    quote_state_columns = {
        "opens": ends_in_quotes(text),
        "stays_open": ends_in_quotes(F.concat(F.lit('"'), text)),
        "rest": F.length(extract_record_continuation(text)),
    }
    with Scratch() as scratch:
        chunks = scratch.materialize(
            chunks.withColumns(quote_state_columns), large_values=True
        )
        chunks_with_boundaries = chunks.select(*chunk_keys, "text").join(
            scratch.materialize(_find_record_boundaries(chunks.drop("text"))),
            chunk_keys,
        )
        restored_text = F.concat(
            "mark", F.left(text, F.length(text) - F.col("added_line_feeds"))
        )
        split_offset = F.coalesce("cut", F.lit(0))
        head = F.struct(
            (F.col("part") - 1).alias("part"),
            F.left(restored_text, split_offset).alias("text"),
        )
        tail = F.struct("part", F.substr(restored_text, split_offset + 1).alias("text"))
        fragments = chunks_with_boundaries.select(
            *chunk_keys, "ends_in_quotes", F.inline(F.array(head, tail))
        ).where(text != "")
        content = F.array_join(
            F.sort_array(F.collect_list(F.struct("split", "chunk", "text")))["text"], ""
        )
        parts = fragments.groupBy("uri", "part", "ends_in_quotes").agg(
            content.alias("content")
        )
        return Scratch().materialize(parts, large_values=True)


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Find the `part` each chunk ends in, and its split offset (`cut`) if it starts in the previous part.

    Each chunk preserves the in-quotes state, toggles it, or sets it unconditionally, so the current state is
    the last value set XOR the parity of the toggles since. The file size reveals whether the line reader
    dropped a byte-order mark (`mark`) or a trailing line feed was added. If the last chunk ends inside
    quotes, the rest of the file would be a single field, so that file's chunks are not merged.
    """
    file_window = Window.partitionBy("uri")
    ordered_window = file_window.orderBy("split", "chunk")
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_parity = F.count_if(opens_quote & ~stays_open).over(ordered_window) % 2 == 1
    last_set_state = F.last(
        F.when(opens_quote == stays_open, opens_quote != F.col("flipped")),
        ignorenulls=True,
    ).over(ordered_window)
    continues_record = F.col("starts_quoted") & ~F.col("ends_in_quotes")
    unread_bytes = F.col("size") - F.sum("bytes").over(file_window)
    is_first = F.lag("chunk").over(ordered_window).isNull()
    is_last = F.lead("chunk").over(ordered_window).isNull()
    return (
        chunks.withColumn("flipped", toggle_parity)
        .withColumn(
            "ends_quoted", F.coalesce(last_set_state, F.lit(False)) != F.col("flipped")
        )
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", 1, False).over(ordered_window)
        )
        .withColumn(
            "ends_in_quotes",
            F.max_by("ends_quoted", F.struct("split", "chunk")).over(file_window),
        )
        .select(
            "uri",
            "split",
            "chunk",
            "ends_in_quotes",
            F.count_if(~continues_record | (F.col("rest") > 0))
            .over(ordered_window)
            .cast("int")
            .alias("part"),
            F.when(continues_record, F.col("rest")).alias("cut"),
            F.when(is_first & (unread_bytes > 0), BYTE_ORDER_MARK)
            .otherwise("")
            .alias("mark"),
            (is_last & unread_bytes.isin(-1, 2)).cast("int").alias("added_line_feeds"),
        )
    )
