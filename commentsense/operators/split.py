"""Reproducible train/test halves and cross-validation folds.

Halves hash the comment id with a seed and the target name, so every copy of
a comment lands in the same half, the two targets split independently, and
a rerun (or a recomputed partition after a lost executor) gives the same
answer. No step depends on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def md5_unit(*parts: Column) -> Column:
    """A deterministic value in [0, 1) from the first 32 bits of an MD5 digest."""
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def half_of(id_col: Column, target: str | Column, seed: int, train_fraction: float = 0.5) -> Column:
    """'train' or 'test' for a comment id under one target (a name or a column of names)."""
    t = F.lit(target) if isinstance(target, str) else target
    u = md5_unit(F.lit(str(seed)), t, id_col)
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame,
    target: str,
    seed: int = 42,
    train_fraction: float = 0.5,
    id_col: str | None = "id",
) -> tuple[DataFrame, DataFrame]:
    """Split rows about ``train_fraction`` / rest by hashed id, for one target.

    Without a key column (``id_col=None``) the split falls back to Spark's
    seeded ``randomSplit``, which is reproducible for a fixed partitioning.
    """
    if id_col is None:
        train, test = df.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
        return train, test
    tagged = df.withColumn("_half", half_of(F.col(id_col), target, seed, train_fraction))
    train = tagged.where(F.col("_half") == "train").drop("_half")
    test = tagged.where(F.col("_half") == "test").drop("_half")
    return train, test


# Hash ranges per class: ranks are counted within a range and offset by the
# rows of the ranges before it, so no task orders a whole class.
RANK_RANGES = 256


def assign_folds(
    df: DataFrame, label_col: str, id_col: str = "id", folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add an integer ``fold`` in [0, folds), stratified by label and equal for all rows of an id.

    Each id belongs to one class, its highest label. The ids of a class are
    ranked by a seeded hash and dealt round-robin, so fold sizes per class
    differ by at most one. Neither row order nor partitioning matters.
    """
    ids = df.groupBy(id_col).agg(F.max(label_col).alias("_class"))
    ids = ids.withColumn("_hash", F.xxhash64(F.lit(seed), id_col))
    ids = ids.withColumn("_range", F.floor(F.col("_hash") / F.lit(2.0**64 / RANK_RANGES)).cast("int"))
    sizes = ids.groupBy("_class", "_range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("_class").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # RANK_RANGES rows per class.
    offsets = sizes.select(
        F.col("_class").alias("_c"), F.col("_range").alias("_r"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = ids.join(
        F.broadcast(offsets), ids["_class"].eqNullSafe(offsets["_c"]) & (ids["_range"] == offsets["_r"])
    )
    within = F.row_number().over(Window.partitionBy("_class", "_range").orderBy("_hash", id_col))
    dealt = placed.select(id_col, ((F.col("_offset") + within - 1) % folds).cast("int").alias("fold"))
    return df.join(dealt, id_col)
