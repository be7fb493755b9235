"""Exact "first k rows" selection without a single-task merge.

``orderBy(...).limit(k)`` sends every partition's top k to one task, which
grows with the number of partitions. Here the rows are ranked by a seeded
hash, cut into ranges by approximate quantiles of that hash, and counted per
range (one small table). Whole ranges below the boundary are kept as they
are; only the one range that straddles the boundary is ranked row by row,
and it holds about 1/ranges of the rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024


def first_k_by_hash(df: DataFrame, k: int, key_cols: list[str], seed: int = 7, ranges: int = RANGES) -> DataFrame:
    """Exactly ``min(k, rows)`` rows of ``df``: those with the smallest seeded hash of ``key_cols``.

    Rows with equal keys are interchangeable, so the result is reproducible
    as a multiset of rows.
    """
    if k <= 0:
        return df.limit(0)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(hashed.approxQuantile("_h", probs, 1.0 / (4 * ranges))))
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_h", outputCol="_range")
    ranged = bucketizer.transform(hashed).withColumn("_range", F.col("_range").cast("int"))
    sizes = sorted((r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    taken = 0
    boundary = None
    for rng, n in sizes:
        if taken + n >= k:
            boundary = (rng, k - taken)
            break
        taken += n
    if boundary is None:
        return df
    rng, need = boundary
    whole = ranged.where(F.col("_range") < rng)
    w = Window.partitionBy("_range").orderBy("_h", *key_cols)
    part = (
        ranged.where(F.col("_range") == rng)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= need)
        .drop("_rank")
    )
    return whole.unionByName(part).drop("_h", "_range")
