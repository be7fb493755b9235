"""Sentiment rates per group, and the shapes the charts need.

A scored row carries ``pos`` and ``neg`` flags (0.0 or 1.0). A group's rates
are ``Positive = 100 * sum(pos) / count`` and ``Negative`` likewise, with every
row weighted equally, no minimum group size, and a NULL key as its own
group. Each rate is a partial then final hash aggregate, so a hot group
(one megathread, one popular day) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date
from commentsense.operators.states import is_valid_state
from commentsense.session import stored


def rate(flag: str) -> Column:
    """``100 * sum(flag) / rows`` of a group, unrounded."""
    return F.lit(100.0) * F.sum(F.col(flag)) / F.count(F.lit(1))


def sentiment_by(
    scored: DataFrame,
    key: Column | str,
    alias: str | None = None,
    pos: str = "pos",
    neg: str = "neg",
    with_count: bool = False,
) -> DataFrame:
    """One row per distinct key: key, [comments,] Positive, Negative."""
    k = F.col(key) if isinstance(key, str) else key
    name = alias or (key if isinstance(key, str) else None)
    grouped = scored.groupBy(k.alias(name) if name else k)
    aggs = [rate(pos).alias("Positive"), rate(neg).alias("Negative")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("comments"))
    return grouped.agg(*aggs)


def sentiment_by_title(scored: DataFrame) -> DataFrame:
    """Per thread title; threads that share a title merge."""
    return sentiment_by(scored, "title")


def sentiment_by_day(scored: DataFrame, time_col: str = "time", zone: str = "UTC") -> DataFrame:
    """Per calendar day, in the given time zone, of the comment's creation time."""
    return sentiment_by(scored, epoch_to_date(time_col, zone), alias="date")


def sentiment_by_state(scored: DataFrame, state_col: str = "state", with_count: bool = False) -> DataFrame:
    """Per valid state; flair that is not exactly a state name is left out."""
    valid = scored.where(is_valid_state(F.col(state_col)))
    return sentiment_by(valid, state_col, with_count=with_count)


def sentiment_by_comment_score(scored: DataFrame) -> DataFrame:
    """Per exact comment score, unbinned; negative scores included."""
    return sentiment_by(scored, "comment_score")


def sentiment_by_submission_score(scored: DataFrame) -> DataFrame:
    """Per exact thread score, renamed ``submission_score``."""
    return sentiment_by(scored, "story_score", alias="submission_score")


def sentiment_by_gilded(scored: DataFrame) -> DataFrame:
    """Per raw gilded value (0, 1, 2 and higher kept apart)."""
    return sentiment_by(scored, "gilded")


def order_by_day(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """The daily report in ascending date order."""
    return daily.orderBy(F.col(date_col).asc())


# The six reports: the report name (also its key column) and the folder
# each is written to.
REPORTS: tuple[tuple[str, str], ...] = (
    ("title", "total"),
    ("date", "day"),
    ("state", "state"),
    ("comment_score", "comment_score"),
    ("submission_score", "story_score"),
    ("gilded", "gilded"),
)


def report_groups(
    scored: DataFrame,
    *totals: Column,
    measures: tuple[str, ...] = ("pos", "neg"),
    time_col: str = "time",
    state_col: str = "state",
    zone: str = "UTC",
) -> DataFrame:
    """The groups of all six reports, each with the given aggregates of the ``measures`` columns.

    One grouping-sets aggregate replaces six scans: each row is expanded once
    per report, partially aggregated map-side and shuffled once. Output:
    report, key (the group value as text; dates as yyyy-MM-dd) and the totals.
    The state report keeps only valid state names.
    """
    keyed = scored.select(
        F.col("title"),
        epoch_to_date(time_col, zone).alias("date"),
        F.when(is_valid_state(F.col(state_col)), F.col(state_col)).alias("state"),
        F.col("comment_score"),
        F.col("story_score").alias("submission_score"),
        F.col("gilded"),
        *measures,
    )
    names = [name for name, _ in REPORTS]
    agg = keyed.groupingSets([[F.col(n)] for n in names], *[F.col(n) for n in names]).agg(
        F.grouping_id(*[F.col(n) for n in names]).alias("_gid"), F.struct(*totals).alias("_totals")
    )
    width = len(names)
    report = None
    key = None
    for i, n in enumerate(names):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        report = F.when(cond, F.lit(n)) if report is None else report.when(cond, F.lit(n))
        value = F.col(n).cast("string")
        key = F.when(cond, value) if key is None else key.when(cond, value)
    out = agg.select(report.alias("report"), key.alias("key"), "_totals.*")
    return out.where(~((F.col("report") == "state") & F.col("key").isNull()))


def six_reports(scored: DataFrame, **columns: str) -> DataFrame:
    """All six reports in long form from one pass: report, key, comments, Positive, Negative."""
    comments = F.count(F.lit(1)).alias("comments")
    return report_groups(scored, comments, rate("pos").alias("Positive"), rate("neg").alias("Negative"), **columns)


def date_range(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """First and last day of a daily report: one row (start, end)."""
    return daily.agg(F.min(date_col).alias("start"), F.max(date_col).alias("end"))


def daily_series(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Every calendar day from the first to the last report day, rates aligned by date.

    Days without a report row get NULL rates; a gap never shifts later days.
    The axis has one row per day in the report's range, so it stays small.
    """
    daily = stored(daily, "daily")  # read twice: for its range and its rates
    bounds = date_range(daily, date_col)
    axis = bounds.select(
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))).alias(date_col)
    )
    return axis.join(daily, date_col, "left").orderBy(date_col)


def net_sentiment(report: DataFrame) -> DataFrame:
    """Add ``Difference = Positive - Negative`` in percentage points."""
    return report.withColumn("Difference", F.col("Positive") - F.col("Negative"))


def gilded_comparison(scored: DataFrame, gilded_col: str = "gilded") -> DataFrame:
    """Rates of gilded (gilded > 0) and not gilded rows, in long form.

    The scored rows are regrouped, so a group's rate weights every comment
    equally rather than averaging the per-value percentages.
    """
    by_flag = scored.groupBy((F.col(gilded_col) > 0).alias("is_gilded")).agg(
        rate("pos").alias("Positive"), rate("neg").alias("Negative")
    )
    return by_flag.unpivot("is_gilded", ["Positive", "Negative"], "sentiment", "pct")
