"""Parse CSV text stored in a column.

Spark's CSV reader binds columns by position and applies one header to all files. Incoming lead
files each have their own header and are accepted or rejected as a whole, so they are parsed here.

Lines end in LF or CRLF. Quoting starts only at the beginning of a field; a quoted field may contain
commas, line breaks and doubled quotes. Backslashes are not escape characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_OPTIONAL_BOM_PATTERN = r"(?:\A\x{FEFF})?+"


def is_well_formed_csv(content: Column, max_fields: Column) -> Column:
    """Check that every quoted field is closed and no record has more than `max_fields` fields."""
    record_pattern = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%1$d}}+"
    return F.rlike(
        content,
        F.format_string(
            rf"\A{_OPTIONAL_BOM_PATTERN}(?:{record_pattern}(?:\r?\n|\z))*+\z",
            max_fields - 1,
        ),
    )


def records(content: Column) -> Column:
    """Return the raw text of every record, including the header. Skips the byte-order mark and empty lines."""
    return F.regexp_extract_all(
        content,
        F.lit(rf"\G{_OPTIONAL_BOM_PATTERN}(?:\r?\n)*+(?!\z)({_RECORD_PATTERN})"),
        1,
    )


def extract_first_record(content: Column) -> Column:
    """Return the first record as parsed by `records`, or ''."""
    return F.regexp_extract(
        content, rf"\A{_OPTIONAL_BOM_PATTERN}(?:\r?\n)*+({_RECORD_PATTERN})", 1
    )


def ends_in_quotes(lines: Column) -> Column:
    """Check whether complete lines that start at a record boundary end inside a quoted field."""
    return ~lines.rlike(rf"\A(?:{_RECORD_PATTERN}\r?\n)*+\z")


def extract_record_continuation(lines: Column) -> Column:
    """Return the text up to the next record boundary, or '' if there is none.

    Expects complete lines that start inside a quoted field.
    """
    return F.substr(
        F.regexp_extract(F.concat(F.lit('"'), lines), rf"\A{_RECORD_PATTERN}\r?\n", 0),
        F.lit(2),
    )


def raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Return the unquoted value of a field. Text after the closing quote is preserved."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
