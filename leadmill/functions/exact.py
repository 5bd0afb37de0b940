"""Exact means without intermediate rounding: integer sums per decimal exponent are combined and rounded once."""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.evaluation import let
from leadmill.functions.text import format_shortest_scientific


def decompose_decimal(number: Column) -> Column:
    """Decompose a finite number into integer `digits` * 10 ** `exponent`, based on its shortest decimal form.

    Numbers below 1e9 in magnitude with at most six decimal places all use exponent -6, so they share one sum.
    """

    def build_struct(digits: Column, exponent: Column) -> Column:
        return F.struct(
            digits.cast("bigint").alias("digits"),
            exponent.cast("int").alias("exponent"),
        )

    def parse_scientific(formatted: Column) -> Column:
        digits = F.replace(F.substring_index(formatted, "e", 1), F.lit("."))
        decimal_places = F.length(digits) - 1 - (number < 0).cast("int")
        return build_struct(
            digits, F.substring_index(formatted, "e", -1).cast("int") - decimal_places
        )

    number = F.zeroifnull(number.cast("double"))
    millionths = F.rint(number * 1e6)
    fits_fixed_scale = (F.abs(number) < 1e9) & (millionths / 1e6 == number)
    full_precision = let(format_shortest_scientific(number), parse_scientific)
    return F.when(fits_fixed_scale, build_struct(millionths, F.lit(-6))).otherwise(
        full_precision
    )


def exact_rounded_mean(sums: Column, count: Column) -> Column:
    """Return the total of an array of (digits, exponent) sums divided by `count`, or 0 if `count` is 0.

    Rounds to one decimal place, half away from zero. The total can have hundreds of digits, so this
    uses Python's arbitrary-precision arithmetic in a UDF. Intended for one row per report.
    """

    def compute_means(sums_batch: pa.Array, counts: pa.Array) -> pa.Array:
        means = []
        for partial_sums, num_values in zip(sums_batch.to_pylist(), counts.to_pylist()):
            total = sum(
                int(digits) * Fraction(10) ** exponent
                for digits, exponent in map(dict.values, partial_sums)
            )
            tenths = (
                math.floor(abs(total) * 10 / num_values + Fraction(1, 2))
                if num_values
                else 0
            )
            means.append((tenths if total >= 0 else -tenths) / 10)
        return pa.array(means, pa.float64())

    return F.arrow_udf(compute_means, "double")(sums, count)
