"""Data-quality views of the raw tables: re-fetched comments and label agreement.

Both are grouped aggregates with partial aggregation, so a comment fetched
or labeled many times (a hot key) is combined map-side before the shuffle
rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.operators.labels import label_targets


def latest_versions(
    comments: DataFrame, id_col: str = "id", version_col: str = "retrieved_on"
) -> DataFrame:
    """One row per comment id: the most recently fetched version.

    Rows equal in id and fetch time are copies, so the choice among them
    does not matter. Rows with a NULL id are dropped.
    """
    latest = comments.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(version_col).alias(version_col), F.count(F.lit(1)).alias("versions")
    )
    # Only ids and fetch times are aggregated; full rows meet once, in the join.
    newest = comments.join(latest, [id_col, version_col]).dropDuplicates([id_col, version_col])
    return newest.select(*comments.columns, "versions")


def label_agreement(labels: DataFrame, id_col: str = "input_id", label_col: str = "label_code") -> DataFrame:
    """Per labeled comment: answers, positive and negative votes, and whether all answers agree.

    Agreement is on both targets at once: every answer gives the same
    (positive, negative) pair.
    """
    targets = labels.select(F.col(id_col).alias("id"), *label_targets(label_col))
    pair = F.col("positive") * 2 + F.col("negative")
    return targets.groupBy("id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("positive").cast("bigint").alias("positive_votes"),
        F.sum("negative").cast("bigint").alias("negative_votes"),
        (F.min(pair) == F.max(pair)).alias("agree"),
    )


def worker_agreement(labels: DataFrame, label_col: str = "label_code") -> DataFrame:
    """Per crowd worker: answers, answers on comments that another worker also answered, and
    how many of those agree with every other answer on the comment.

    An answer agrees with all the others exactly when the comment's answers are
    unanimous, so one per-comment aggregate (partial, map-side) is joined back
    to the answers by comment id; no answer is compared pairwise.
    """
    answers = labels.select("worker_id", F.col("input_id").alias("id"))
    workers = labels.groupBy(F.col("input_id").alias("id")).agg(
        (F.min("worker_id") != F.max("worker_id")).alias("shared")
    )
    per_comment = label_agreement(labels, label_col=label_col).select("id", "agree").join(workers, "id")
    joined = answers.join(per_comment, "id", "inner")
    shared = F.col("shared")
    return joined.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum(shared.cast("long")).alias("shared_answers"),
        F.sum((shared & F.col("agree")).cast("long")).alias("unanimous_answers"),
    ).withColumn(
        "agreement",
        F.when(F.col("shared_answers") > 0, F.lit(100.0) * F.col("unanimous_answers") / F.col("shared_answers")),
    )
