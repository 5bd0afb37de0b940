"""Strict JSON validation. Spark's built-in functions accept a lot of malformed input that indicates a bad response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    # The parser stops after the first value. Reading the text's checksum back from directly after
    # that value proves there is no trailing content.
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"value":'),
        text,
        F.lit(',"checksum":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    is_complete = F.from_json(wrapped, "checksum BIGINT", _STRICT_JSON_OPTIONS)[
        "checksum"
    ].eqNullSafe(checksum)
    return is_complete & text.rlike(r"\A\s*\{")


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Reading a number or object as STRING would return its JSON text.

    Use `from_json` to read the string itself: a variant decodes it in the JVM's default charset, which may be ASCII.
    """
    return F.schema_of_variant(value) == "STRING"
