"""Looks behind the sentiment reports: what was left out, and what goes with sentiment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date, strip_id_prefix
from commentsense.operators.filters import QUOTE_PREFIX, SARCASM_MARKER
from commentsense.operators.reports import rate
from commentsense.operators.states import is_valid_state
from commentsense.session import stored

FUNNEL = ("stored", "has_body", "not_quoted", "not_sarcasm", "has_thread", "valid_state")
THRESHOLDS = tuple(range(5, 100, 5))


def comment_funnel(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Rows and distinct ids that are left after each filter and join of the scoring job.

    Every step keeps what the ones before it kept; a comment of a thread that
    is stored twice counts once.
    """
    body = F.col("body")
    checks = [F.lit(True), body.isNotNull(), ~body.startswith(QUOTE_PREFIX), ~body.contains(SARCASM_MARKER)]
    # Bodies are only looked at before the join.
    passed = [
        F.coalesce(reduce(lambda a, b: a & b, checks[: i + 1]), F.lit(False)).alias(f"p{i}") for i in range(4)
    ]
    early = comments.select("id", strip_id_prefix("link_id").alias("key"), "author_flair_text", *passed)
    known = threads.select(F.col("id").alias("thread")).distinct()
    joined = early.join(known, F.col("key") == F.col("thread"), "left")
    with_thread = F.col("p3") & F.col("thread").isNotNull()
    in_state = with_thread & F.coalesce(is_valid_state(F.col("author_flair_text")), F.lit(False))
    flags = [*(F.col(f"p{i}") for i in range(4)), with_thread, in_state]
    per_id = joined.groupBy("id").agg(*[F.count_if(flag).alias(f"n{i}") for i, flag in enumerate(flags)])
    totals = per_id.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"r{i}") for i in range(6)],
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"i{i}") for i in range(6)],
    )
    steps = [
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(name).alias("step"),
            F.col(f"r{i}").alias("comment_rows"),
            F.col(f"i{i}").alias("comment_ids"),
            (F.col(f"r{max(i - 1, 0)}") - F.col(f"r{i}")).alias("dropped_rows"),
        )
        for i, name in enumerate(FUNNEL)
    ]
    return totals.select(F.inline(F.array(*steps)))


def sentiment_correlation(scored: DataFrame) -> DataFrame:
    """Pearson correlation of both flags with scores, gilding and day, in one pass.

    A coefficient is NULL where a side has fewer than two values.
    """
    day = F.datediff(epoch_to_date("time"), F.lit("1970-01-01").cast("date"))
    measures = {"comment_score": F.col("comment_score"), "story_score": F.col("story_score"),
                "gilded": F.col("gilded"), "day": day}

    def coefficient(measure, flag):
        varies = (F.min(measure) != F.max(measure)) & (F.min(flag) != F.max(flag))
        spread = F.stddev_pop(measure) * F.stddev_pop(flag)
        return F.when(varies, F.try_divide(F.covar_pop(measure.cast("double"), F.col(flag)), spread))

    total = F.count(F.lit(1)).alias("comments")
    columns = [coefficient(m, f).alias(f"{n}_{f}") for n, m in measures.items() for f in ("pos", "neg")]
    rows = [
        F.struct(F.lit(n).alias("measure"), F.col("comments"), F.col(f"{n}_pos").alias("Positive"), F.col(f"{n}_neg").alias("Negative"))
        for n in measures
    ]
    return scored.agg(total, *columns).select(F.inline(F.array(*rows)))


def reply_sentiment(comments: DataFrame) -> DataFrame:
    """Rates of replies by the flags of the comment they answer.

    ``comments`` has id, parent_id, retrieved_on, ``kept`` (it is scored) and
    the flags. Each id counts once, by its latest version.
    """
    version = F.struct("parent_id", "kept", "pos", "neg")
    latest = comments.groupBy("id").agg(F.max_by(version, "retrieved_on").alias("v")).select("id", "v.*").where("kept")
    parents = latest.select(
        F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("pos").alias("parent_pos"), F.col("neg").alias("parent_neg")
    )
    return latest.join(parents, "parent_id").groupBy("parent_pos", "parent_neg").agg(
        F.count(F.lit(1)).alias("replies"), rate("pos").alias("Positive"), rate("neg").alias("Negative")
    )


def threshold_report(scores: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """Hits and misses per target at every candidate threshold.

    ``scores`` has target, score and a 0/1 label. A row is flagged if its score
    is strictly above the threshold.
    """
    above = reduce(lambda a, b: a + b, [(F.col("score") > t / 100).cast("int") for t in THRESHOLDS])
    # At most one row per target and number of thresholds passed.
    counted = scores.groupBy("target", above.alias("passed")).agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")
    )
    spark = scores.sparkSession
    grid = spark.createDataFrame(
        [(t, i, pct) for t in targets for i, pct in enumerate(THRESHOLDS)], "target string, place int, threshold_pct int"
    )
    flagged = F.col("passed") > F.col("place")
    count = lambda hit, column: F.coalesce(F.sum(F.when(hit, F.col(column)).otherwise(0)), F.lit(0))
    table = F.broadcast(grid).join(counted, "target", "left").groupBy("target", "threshold_pct").agg(
        count(flagged, "p").alias("tp"), count(flagged, "n").alias("fp"),
        count(~flagged, "p").alias("fn"), count(~flagged, "n").alias("tn"),
    )
    share = lambda other: F.when(F.col("tp") + F.col(other) > 0, F.col("tp") / (F.col("tp") + F.col(other)))
    return table.withColumns({"precision": share("fp"), "recall": share("fn")})


def day_terms(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each UTC day apart from the whole period, by log-likelihood ratio.

    ``rows`` has created_utc and terms. Terms no more frequent on a day than
    overall are left out; equal scores are ranked by term.
    """
    dated = rows.select(epoch_to_date("created_utc").alias("date"), F.array_distinct("terms").alias("terms"))
    # The rows of a day are counted under NULL, which is never a term.
    listed = dated.select("date", F.explode(F.array_append("terms", F.lit(None).cast("string"))).alias("term"))
    counts = stored(listed.groupBy("date", "term").agg(F.count(F.lit(1)).alias("a")), "day-terms")
    days = counts.where("term IS NULL").select("date", F.col("a").alias("n"))
    total = days.agg(F.sum("n")).first()[0] or 1
    terms = counts.where("term IS NOT NULL")
    overall = terms.groupBy("term").agg(F.sum("a").alias("term_total"))
    table = terms.join(overall, "term").join(F.broadcast(days), "date")
    a, whole = F.col("a"), F.col("term_total")
    expected = whole * F.col("n") / F.lit(total)
    rest = F.when(whole == a, 0.0).otherwise((whole - a) * F.ln((whole - a) / (whole - expected)))
    scored = table.where(a > expected).withColumn("score", 2 * (a * F.ln(a / expected) + rest))
    order = Window.partitionBy("date").orderBy(F.desc("score"), "term")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("date", "rank", "term", a.alias("term_rows"), "score")
