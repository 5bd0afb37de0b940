"""String helpers for trimming, null placeholders, title case, and number parsing and formatting."""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.evaluation import let

# All Unicode whitespace; U+3000 is the highest code point. Spark's `trim` only removes the ASCII space.
WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# Placeholders that spreadsheets and scripts write for missing values.
NULL_PLACEHOLDERS = ("nan", "0", "0.0", "None")

_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_CASED_CHAR_CLASSES = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ''."""
    return F.coalesce(text, F.lit(""))


@cache
def trimmed(name: str) -> Column:
    """Return the named column with surrounding whitespace removed and null replaced with ''."""
    text = F.col(name)
    # Fast path: most values start and end with visible ASCII, and checking that is several times cheaper than trimming.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    # `let` also makes Spark generate a separate method per column. Inlined into one method, a lead's dozen
    # columns exceed the JVM's JIT compilation limit and run four times slower.
    return F.when(text.isNull(), "").when(is_trimmed, text).otherwise(let(text, strip))


@cache
def cleaned(name: str) -> Column:
    """Like `trimmed`, but replace null placeholders with ''. They are matched before trimming, so a padded '0' is kept."""
    return F.when(F.col(name).isin(*NULL_PLACEHOLDERS), "").otherwise(trimmed(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    return any_of(text.contains(substring) for substring in substrings)


def contains_any_ignore_case(text: Column, substrings: Iterable[str]) -> Column:
    """Case-insensitive version of `contains_any`. The substrings must be lowercase."""
    return let(F.lower(text), lambda lowercased: contains_any(lowercased, substrings))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters. Unlike `initcap`, this includes runs after a hyphen or apostrophe."""
    runs = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_CHAR_CLASSES}]+|[^{_CASED_CHAR_CLASSES}]+"), 0
    )
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def to_number(text: Column) -> Column:
    """Parse the text as a finite decimal number, or return null. A plain cast would accept 'NaN' and '1d'."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def format_shortest_scientific(number: Column) -> Column:
    """Format a double in scientific notation with the fewest digits that round-trip, e.g. '1.25e-07'."""

    def format_with_precision(precision: Column) -> Column:
        return F.printf(F.concat(F.lit("%."), precision, F.lit("e")), number)

    candidates = F.transform(F.sequence(F.lit(0), F.lit(17)), format_with_precision)
    return F.get(F.filter(candidates, lambda text: text.cast("double") == number), 0)


def plain_number_length(number: Column) -> Column:
    """Return the length of a double's shortest non-scientific representation with at least one decimal place."""

    def length_from_scientific(formatted: Column) -> Column:
        num_digits = F.length(
            F.translate(F.substring_index(formatted, "e", 1), "-.", "")
        )
        exponent = F.substring_index(formatted, "e", -1).cast("int")
        integer_length = F.greatest(exponent + 1, F.lit(1))
        fraction_length = F.greatest(num_digits - exponent - 1, F.lit(1))
        return (number < 0).cast("int") + integer_length + 1 + fraction_length

    text = number.cast("string")
    return F.when(
        text.contains("E"),
        let(format_shortest_scientific(number), length_from_scientific),
    ).otherwise(F.length(text))
