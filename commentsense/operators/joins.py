"""Equi-joins between comments, threads, labels, predictions and regions.

Nothing is deduplicated before a join: repeated keys multiply rows, as the
reports expect. The comment table is the big side of every join. Whether the
other side (threads, labels) is broadcast is left to Spark, which knows its
measured size in bytes; otherwise the sort-merge join runs and adaptive
execution splits a hot key's partition (one megathread can hold a large share
of all comments). The 51-row state dimension and state-level reports (one row
per state) are always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.functions.keys import strip_id_prefix

def join_labels(
    comments: DataFrame,
    labels: DataFrame,
    id_col: str = "id",
    label_id_col: str = "input_id",
) -> DataFrame:
    """Comments with their crowd answers; every (comment row, answer) pair is kept."""
    right = labels.withColumnRenamed(label_id_col, "_label_id")
    joined = comments.join(right, comments[id_col] == right["_label_id"], "inner")
    return joined.drop("_label_id")


def join_submissions(
    comments: DataFrame,
    threads: DataFrame,
    link_col: str = "link_id",
    thread_cols: tuple[str, ...] = ("title", "score"),
    thread_aliases: tuple[str, ...] = ("title", "story_score"),
) -> DataFrame:
    """Attach thread columns through ``link_id`` minus its first three characters.

    Orphans and malformed keys drop (inner join); repeated thread rows
    multiply. The comment side's ``link_id`` is consumed. Pass only the comment
    columns that are needed afterwards: wide ones may go through a shuffle.
    """
    left = comments.withColumn("_thread_id", strip_id_prefix(link_col)).drop(link_col)
    right = threads.select(
        F.col("id").alias("_tid"),
        *[F.col(c).alias(a) for c, a in zip(thread_cols, thread_aliases)],
    )
    joined = left.join(right, left["_thread_id"] == right["_tid"], "inner")
    return joined.drop("_thread_id", "_tid")


def join_predictions(
    pos_df: DataFrame, neg_df: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Combine separately stored predictions by comment id (k copies each side give k*k rows)."""
    return pos_df.join(neg_df, id_col, "inner")


def join_valid_states(
    scored: DataFrame, states: DataFrame, state_col: str = "state", value_col: str = "value"
) -> DataFrame:
    """Keep rows whose flair is exactly a state name.

    A left-semi join against the broadcast state dimension: the dimension has
    51 names, so the broadcast is bounded and the scored side never shuffles.
    """
    dim = F.broadcast(states.select(F.col(value_col).alias("_state")))
    return scored.join(dim, scored[state_col] == dim["_state"], "left_semi")


def join_map_regions(
    state_report: DataFrame,
    regions: DataFrame,
    state_col: str = "state",
    region_col: str = "region",
) -> DataFrame:
    """Right join of a state report onto regions by lowercased state name.

    Regions without a state keep NULL rates; states without a region drop.
    The report side has at most one row per state, so it is broadcast and
    the region side keeps its partitioning.
    """
    report = F.broadcast(state_report.withColumn("_region_key", F.lower(F.col(state_col))))
    joined = report.join(regions, report["_region_key"] == regions[region_col], "right")
    return joined.drop("_region_key")
