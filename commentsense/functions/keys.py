"""Scalar column functions for keys, dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer label text: optional white space, an optional sign, decimal digits.
_INTEGER_TEXT = r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(link_id: Column | str) -> Column:
    """Drop the first three characters (``t3_``), whatever they are; shorter gives ``''``."""
    return F.substring(_col(link_id), 4, 2**31 - 1)


def epoch_to_date(seconds: Column | str, time_zone: str = "UTC") -> Column:
    """The calendar day of an epoch second in ``time_zone`` (UTC by default).

    The result never depends on the session time zone: UTC days are plain
    integer division, other zones shift the UTC instant to local wall time.
    """
    s = _col(seconds)
    if time_zone == "UTC":
        return F.date_from_unix_date(F.floor(s / F.lit(_SECONDS_PER_DAY)).cast("int"))
    local = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(s), time_zone))
    return F.date_from_unix_date(F.floor(local / F.lit(_SECONDS_PER_DAY)).cast("int"))


def parse_report_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def label_value(label: Column | str) -> Column:
    """A label's integer value: trimmed, signed decimal text; anything else is NULL."""
    digits = F.regexp_extract(_col(label), _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def target_flag(label: Column | str, value: int) -> Column:
    """1 when the label reads as ``value``, else 0 (NULL and malformed included)."""
    return F.when(label_value(label) == F.lit(value), F.lit(1)).otherwise(F.lit(0))
