"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mention_signals.functions.text import decimal_text

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch seconds given as text to a UTC instant, fraction dropped (floor).

    NULL when the text is missing, not a number, or outside years 1-9999.
    """
    x = decimal_text(text).try_cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(MIN_EPOCH_SECONDS)) & (
        x < F.lit(MAX_EPOCH_SECONDS + 1)
    )
    return F.when(ok, F.timestamp_seconds(F.floor(x))).otherwise(
        F.lit(None).cast("timestamp")
    )
