"""Helpers for wall-clock timestamps (`timestamp_ntz`) that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_to_second(timestamp: Column) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS'. `date_format` would shift timestamps that fall in a daylight-saving gap."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_to_minute(timestamp: Column) -> Column:
    """Format as 'YYYY-MM-DD HH:MM'."""
    return F.substring_index(timestamp.cast("string"), ":", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def duration_text(seconds: Column) -> Column:
    """Format whole seconds as a duration, e.g. '59s', '1m 0s' or '62m 5s'."""
    with_minutes = F.format_string("%dm %ds", F.floor(seconds / 60), seconds % 60)
    return F.when(seconds >= 60, with_minutes).otherwise(
        F.format_string("%ds", seconds)
    )
