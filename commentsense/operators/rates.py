"""Sentiment rates put right: small groups smoothed, false alarms corrected, changes of the crowd split off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date
from commentsense.session import stored

FLAGS = {"positive": "pos", "negative": "neg"}


def _kinship(groups: DataFrame, flag: str) -> tuple[float, float]:
    """How much more alike rows of one group are than rows of all (0 to 1), and the overall share.

    One-way analysis of variance: the spread between groups against that within them.
    """
    n, share = F.col("n"), F.col(flag) / F.col("n")
    titles, rows, flagged, squares = groups.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(flag), F.sum(n.cast("double") * n)
    ).first()
    overall = flagged / rows if rows else 0.0
    if titles is None or titles < 2 or rows == titles:
        return 0.0, overall
    apart = F.sum(n * (share - overall) * (share - overall))
    between, within = groups.agg(apart, F.sum(n * share * (1 - share))).first()
    between, within = between / (titles - 1), within / (rows - titles)
    size = (rows - squares / rows) / (titles - 1)
    below = between + (size - 1) * within
    return (max(0.0, (between - within) / below) if below else 0.0), overall


def smoothed_title_rates(scored: DataFrame) -> DataFrame:
    """Rates per thread title, small titles drawn towards the overall rate.

    Columns: title, comments, Positive, Negative. The weight of a title's own rate
    grows with its comments, the faster the more titles differ from each other.
    """
    sums = scored.groupBy("title").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FLAGS.values()])
    groups = stored(sums, "titles")
    rates = []
    for name, flag in (("Positive", "pos"), ("Negative", "neg")):
        alike, overall = _kinship(groups, flag)
        own = F.col("n") * alike / (1 + (F.col("n") - 1) * alike)
        rates.append((100 * (own * F.col(flag) / F.col("n") + (1 - own) * overall)).alias(name))
    return groups.select("title", F.col("n").alias("comments"), *rates)


def corrected_daily_rates(scored: DataFrame, unseen: DataFrame) -> DataFrame:
    """Estimate the true daily rates from the flagged ones and each classifier's known errors.

    ``unseen`` has target, label and ``flagged`` (0.0 or 1.0) of held-out rows. One row per
    target and UTC day: comments, flagged (percent), hit_rate, false_rate, corrected.
    The last is NULL if a rate is unknown or the classifier is no better than chance.
    """
    share = lambda label: F.avg(F.when(F.col("label") == label, F.col("flagged")))
    known = unseen.groupBy("target").agg(share(1).alias("hit_rate"), share(0).alias("false_rate"))
    rates = {row["target"]: (row["hit_rate"], row["false_rate"]) for row in known.collect()}
    daily = scored.groupBy(epoch_to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("comments"), *[F.sum(flag).alias(flag) for flag in FLAGS.values()]
    )
    number = lambda value: F.lit(value).cast("double")
    targets = [
        F.struct(F.lit(t).alias("target"), F.col(flag).alias("n"), *(
            number(rate).alias(name) for name, rate in zip(("hit_rate", "false_rate"), rates.get(t, (None, None)))
        ))
        for t, flag in FLAGS.items()
    ]
    rows = daily.select("date", "comments", F.inline(F.array(*targets)))
    better = F.col("hit_rate") > F.col("false_rate")
    flagged = F.col("n") / F.col("comments")
    true_share = F.try_divide(flagged - F.col("false_rate"), F.col("hit_rate") - F.col("false_rate"))
    corrected = F.when(better, F.least(F.greatest(100 * true_share, F.lit(0.0)), F.lit(100.0)))
    return rows.select(
        "target", "date", "comments", (100 * flagged).alias("flagged"), "hit_rate", "false_rate", corrected.alias("corrected")
    )


def monthly_change_by_authors(comments: DataFrame) -> DataFrame:
    """Split each month's change in sentiment between authors who stayed, joined and left.

    ``comments`` has author, created_utc and the flags, one row per counted comment.
    One row per target and UTC month that follows on a month with comments: stayers
    (authors of both months), change, from_stayers, from_joiners and
    from_leavers in percentage points. The last three add up to the change and are
    NULL without stayers.
    """
    month = F.trunc(epoch_to_date("created_utc"), "month").alias("month")
    authors = comments.groupBy("author", month).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(flag).alias(flag) for flag in FLAGS.values()]
    )
    # At most one row per month in each author's window.
    order = Window.partitionBy("author").orderBy("month")
    came = F.coalesce(F.lag("month").over(order) == F.add_months("month", -1), F.lit(False))
    stays = F.coalesce(F.lead("month").over(order) == F.add_months("month", 1), F.lit(False))
    marked = authors.withColumns({"came": came, "stays": stays})
    sums = [F.count_if("came").alias("stayers")]
    for name in ("n", *FLAGS.values()):
        sums += [F.sum(name).alias(name), *(F.sum(F.when(F.col(side), F.col(name))).alias(f"{side}_{name}") for side in ("came", "stays"))]
    months = stored(marked.groupBy("month").agg(*sums), "months")
    rates = [
        (F.try_divide(100 * F.col(f"{side}{flag}"), F.col(f"{side}n"))).alias(f"{side}{flag}_rate")
        for side in ("", "came_", "stays_")
        for flag in FLAGS.values()
    ]
    now = months.select("month", "stayers", *rates)
    before = now.select(F.add_months("month", 1).alias("month"), *[F.col(c).alias(f"last_{c}") for c in now.columns[2:]])
    parts = [
        F.struct(
            F.lit(target).alias("target"),
            (F.col(f"{flag}_rate") - F.col(f"last_{flag}_rate")).alias("change"),
            (F.col(f"came_{flag}_rate") - F.col(f"last_stays_{flag}_rate")).alias("from_stayers"),
            (F.col(f"{flag}_rate") - F.col(f"came_{flag}_rate")).alias("from_joiners"),
            (F.col(f"last_stays_{flag}_rate") - F.col(f"last_{flag}_rate")).alias("from_leavers"),
        )
        for target, flag in FLAGS.items()
    ]
    rows = now.join(before, "month").select("month", "stayers", F.inline(F.array(*parts)))
    return rows.select("target", "month", "stayers", "change", "from_stayers", "from_joiners", "from_leavers")
