"""Hour and sensor-key expressions for hourly readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_hour(text: Column) -> Column:
    """Zone-less hour from 'YYYY-MM-DDTHH:MM' or 'YYYY-MM-DD HH:MM:SS' text; null if unreadable.

    Spark's text-to-timestamp cast accepts both the 'T' and the space form, with
    or without seconds, so one cast covers both handoff formats.
    """
    return text.try_cast("timestamp_ntz")


def hour_text(hour: Column) -> Column:
    """Canonical 'YYYY-MM-DDTHH:MM' text of an hour."""
    text = hour.cast("string")  # formatting functions would go through the session's time zone
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 5))


def trim_ws(text: Column) -> Column:
    """Text without surrounding white space (case and inner spaces kept)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
