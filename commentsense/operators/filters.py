"""Row filters and sampling on comment tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quoted replies start with the HTML-escaped ">".
QUOTE_PREFIX = "&gt"

# The sarcasm tag. A plain, case-sensitive substring, so it also matches
# URL paths such as "/search".
SARCASM_MARKER = "/s"

# The legacy marker: a lone lowercase "s", which is what a "\s" pattern
# becomes inside SQL LIKE. It drops every body containing an "s" and is kept
# only so that reports made with that filter can be reproduced.
AS_RUN_MARKER = "s"

# The partial, known-bad last day of the crawl.
BAD_DAYS = (dt.date(2018, 12, 31),)


def filter_quoted(df: DataFrame, body: str = "body", prefix: str = QUOTE_PREFIX) -> DataFrame:
    """Drop bodies that start with ``prefix`` and NULL bodies.

    ``startsWith`` reaches the Parquet scan as a pushed filter.
    """
    c = F.col(body)
    return df.where(c.isNotNull() & ~c.startswith(prefix))


def filter_marker(df: DataFrame, body: str = "body", marker: str = SARCASM_MARKER) -> DataFrame:
    """Drop bodies that contain ``marker`` anywhere (case-sensitive) and NULL bodies."""
    c = F.col(body)
    return df.where(c.isNotNull() & ~c.contains(marker))


def eligible_for_scoring(
    df: DataFrame, body: str = "body", marker: str = SARCASM_MARKER
) -> DataFrame:
    """Both scoring filters: no quoted replies, no marker, no NULL body."""
    return filter_marker(filter_quoted(df, body), body, marker)


def filter_bad_dates(
    daily: DataFrame, date_col: str = "date", bad_days: tuple[dt.date, ...] = BAD_DAYS
) -> DataFrame:
    """Remove report rows dated on a known bad day; NULL dates stay."""
    c = F.col(date_col)
    return daily.where(c.isNull() | ~c.isin(*[F.lit(d) for d in bad_days]))


def sample_with_replacement(df: DataFrame, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """A seeded Poisson sample: each row appears k >= 0 times with mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)
