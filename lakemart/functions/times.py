"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 accepted for event times: a date, then optionally a time after
# "T" or a space (seconds and fraction optional), then optionally "Z" or a
# +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text into a timestamp; anything else gives null.

    Text without an offset is read as UTC whatever the session zone is: the
    value is rewritten with an explicit zone before the cast. Spark's own
    cast is more lenient (it takes ``2024`` or ``2024-03``), so the pattern
    is checked first.
    """
    date_part = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 2)
    zone_part = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 3)
    normalized = F.concat(
        date_part,
        F.lit("T"),
        F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part),
        F.when(zone_part == "", F.lit("Z")).otherwise(zone_part),
    )
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN),
                  F.try_to_timestamp(normalized))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def folder_stamp(ts: Column) -> Column:
    """UTC folder stamp of a timestamp, ``yyyy-MM-ddTHHmmssZ``."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = utc_date(ts)
    second_of_day = F.pmod(seconds, F.lit(86_400))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((second_of_day % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((second_of_day % 60).cast("int").cast("string"), 2, "0"),
        F.lit("Z"),
    )
