"""Exact ROC curves and areas over distributed (score, label) pairs.

The pairs are first reduced to one row per distinct score with its positive
and negative counts (a partial aggregate, so tied scores cost nothing). The
running totals over descending scores then need an order across the whole
table; a window with no partition key would run in one task. Instead the
distinct scores are cut into ranges by approximate quantiles, each range
takes its running sums in its own window partition, and each range's
starting offset comes from a table with one row per range (a bounded map
literal, no join). Every step stays distributed however many scores there
are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentsense.session import stored

# Number of score ranges the running sums are split into.
RANGES = 256


def score_counts(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: score, pos (label 1 count), neg (label 0 count)."""
    is_pos = (F.col(label) == 1).cast("long")
    return pairs.groupBy(F.col(score).alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )


def _with_range(counts: DataFrame, ranges: int) -> DataFrame:
    """Add ``_range``, the number of the score range that a row falls into."""
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile("score", probs, 1.0 / (4 * ranges)))) if ranges > 1 else []
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="keep")
    return bucketed.transform(counts).withColumn("_range", F.col("_range").cast("int"))


def cumulative_counts(counts: DataFrame, ranges: int = RANGES) -> tuple[DataFrame, int, int]:
    """Add ``cum_pos`` and ``cum_neg``: counts of pairs scoring at or above each score.

    Returns the table and the class totals (P, N).
    """
    ranged = _with_range(counts, ranges)
    totals = ranged.groupBy("_range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()
    totals = sorted(((r["_range"], r["p"] or 0, r["n"] or 0) for r in totals), reverse=True)
    offsets: list = []
    run_p = run_n = 0
    for rng, p, n in totals:
        offsets += [F.lit(rng), F.struct(F.lit(run_p).alias("p"), F.lit(run_n).alias("n"))]
        run_p += p
        run_n += n
    if not offsets:
        empty = ranged.withColumn("cum_pos", F.lit(0)).withColumn("cum_neg", F.lit(0))
        return empty.drop("_range"), 0, 0
    start = F.element_at(F.create_map(*offsets), F.col("_range"))
    w = Window.partitionBy("_range").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.withColumn("_start", start).select(
        "score",
        "pos",
        "neg",
        (F.col("_start.p") + F.sum("pos").over(w)).alias("cum_pos"),
        (F.col("_start.n") + F.sum("neg").over(w)).alias("cum_neg"),
    )
    return out, run_p, run_n


def roc_points(pairs: DataFrame, score: str = "score", label: str = "label") -> tuple[DataFrame, int, int]:
    """Per distinct score: score, pos, neg, cum_pos, cum_neg, fpr, tpr; and the class totals.

    fpr and tpr are the shares of label-0 and label-1 pairs scoring at or
    above the score; a rate whose class is absent is NULL. Keeping the counts
    next to the rates lets the area be summed point by point, in any order.
    """
    cum, p, n = cumulative_counts(stored(score_counts(pairs, score, label), "score-counts"))
    tpr = (F.col("cum_pos") / F.lit(float(p))) if p else F.lit(None).cast("double")
    fpr = (F.col("cum_neg") / F.lit(float(n))) if n else F.lit(None).cast("double")
    return cum.select("score", "pos", "neg", "cum_pos", "cum_neg", fpr.alias("fpr"), tpr.alias("tpr")), p, n


def curve_from_points(points: DataFrame, positives: int, negatives: int) -> DataFrame:
    """(threshold, fpr, tpr) rows, plus the (NULL, 0, 0) start of the curve."""
    spark = points.sparkSession
    origin = spark.createDataFrame(
        [(None, 0.0 if negatives else None, 0.0 if positives else None)],
        "threshold double, fpr double, tpr double",
    )
    return origin.unionByName(
        points.select(F.col("score").cast("double").alias("threshold"), "fpr", "tpr")
    )


def auc_from_points(points: DataFrame, positives: int, negatives: int) -> DataFrame:
    """One row: positives, negatives, auc (NULL when a class is absent).

    Each distinct score adds its negatives times the positives above it plus
    half its own positives (ties count one half): the trapezoid area.
    """
    spark = points.sparkSession
    if not positives or not negatives:
        return spark.createDataFrame(
            [(positives, negatives, None)], "positives bigint, negatives bigint, auc double"
        )
    above = F.col("cum_pos") - F.col("pos")
    area = points.agg(F.sum(F.col("neg") * (above + F.col("pos") / F.lit(2.0))).alias("_area"))
    return area.select(
        F.lit(positives).cast("bigint").alias("positives"),
        F.lit(negatives).cast("bigint").alias("negatives"),
        (F.col("_area") / (F.lit(float(positives)) * F.lit(float(negatives)))).alias("auc"),
    )


def roc_curve(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the (NULL, 0, 0) start."""
    points, p, n = roc_points(pairs, score, label)
    return curve_from_points(points, p, n)


def roc_auc(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: positives, negatives, auc: the probability that a random label-1
    pair outscores a random label-0 pair, ties counting one half."""
    points, p, n = roc_points(pairs, score, label)
    return auc_from_points(points, p, n)


def roc_auc_binned(
    pairs: DataFrame, score: str = "score", label: str = "label", bins: int = 1000
) -> DataFrame:
    """One row: auc from a curve of at most ``bins`` points, its start included.

    Neighbouring scores are merged into groups of about equal numbers of pairs,
    and each group counts as one score.
    """
    points, p, n = roc_points(pairs, score, label)
    if not p or not n:
        return pairs.sparkSession.createDataFrame([(None,)], "auc double")
    group = F.floor((F.col("cum_pos") + F.col("cum_neg") - 1) * F.lit(bins - 1) / F.lit(p + n))
    merged = points.groupBy(group.alias("_group")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("cum_pos").alias("cum_pos")
    )
    return auc_from_points(merged, p, n).select("auc")


def auc_by(
    pairs: DataFrame, by: list[str], score: str = "score", label: str = "label", ranges: int = RANGES
) -> DataFrame:
    """Exact area of many groups of pairs in one pass, with its standard error.

    One row per group: the ``by`` columns (not NULL), positives, negatives, auc,
    std_error. The win share of a pair is the share of pairs of the other class that it
    ranks right, ties counting one half. Its mean is the area; the error comes
    from the sample variances of both classes' win shares. The area is NULL if a
    class is absent, the error if a class has fewer than two pairs.
    """
    is_pos = (F.col(label) == 1).cast("long")
    counts = pairs.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )
    ranged = _with_range(stored(counts, "score-counts"), ranges)
    # At most one row per group and range.
    totals = ranged.groupBy(*by, "_range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    whole = Window.partitionBy(*by)
    above = whole.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("p").over(above), F.lit(0)).alias("p_above"),
        F.sum("p").over(whole).alias("positives"),
        F.sum("n").over(whole).alias("negatives"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
    )
    higher = Window.partitionBy(*by, "_range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda count, start: F.col(start) + F.coalesce(F.sum(count).over(higher), F.lit(0))
    placed = ranged.join(offsets, [*by, "_range"]).withColumns(
        {"p_above": before("pos", "p_above"), "n_above": before("neg", "n_above")}
    )
    # Win shares, less one half: sums of small numbers keep their precision.
    win = 0.5 - F.try_divide(F.col("n_above") + F.col("neg") / 2, F.col("negatives"))
    lose = F.try_divide(F.col("p_above") + F.col("pos") / 2, F.col("positives")) - 0.5
    sums = placed.groupBy(*by, "positives", "negatives").agg(
        F.sum(F.col("pos") * win).alias("w"),
        F.sum(F.col("pos") * win * win).alias("w2"),
        F.sum(F.col("neg") * lose).alias("l"),
        F.sum(F.col("neg") * lose * lose).alias("l2"),
    )

    def spread(total: str, squares: str, count: str) -> Column:
        """Sample variance divided by the number of pairs."""
        n = F.col(count)
        left = F.greatest(F.col(squares) - F.try_divide(F.col(total) * F.col(total), n), F.lit(0.0))
        return F.when(n > 1, F.try_divide(left, (n - 1) * n))

    error = F.sqrt(spread("w", "w2", "positives") + spread("l", "l2", "negatives"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(
        *by,
        "positives",
        "negatives",
        F.when(both, F.col("w") / F.col("positives") + 0.5).alias("auc"),
        F.when(both, error).alias("std_error"),
    )
