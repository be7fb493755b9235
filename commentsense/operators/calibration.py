"""What a classifier's score is worth: observed chances that never fall as the score rises."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentsense.session import stored

STEPS = "score_from double, score_to double, pairs long, hits long"
LOOKUP_RANGES = 512


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring steps, in ascending order, whose share of hits does not rise."""
    steps: list[tuple] = []
    schema = None
    for batch in batches:
        schema = batch.schema
        for low, high, pairs, hits in zip(*(column.to_pylist() for column in batch.columns)):
            # Products of whole numbers compare the shares exactly.
            while steps and steps[-1][3] * pairs >= hits * steps[-1][2]:
                low, _, more_pairs, more_hits = steps.pop()
                pairs, hits = pairs + more_pairs, hits + more_hits
            steps.append((low, high, pairs, hits))
    if steps:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*steps), schema)], schema.names)


def calibration_steps(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Isotonic regression of 0/1 labels on scores: score_from, score_to, pairs, chance.

    Each step is a longest run of neighbouring scores with equal chance, the mean
    label of its pairs. Chances rise from step to step. Pairs without a score
    are left out.

    Steps are pooled within score ranges first, then across them in one task. By
    then only steps with rising shares are left in each range, of which n pairs
    can give no more than about the cube root of n squared.
    """
    counts = pairs.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score_from")).agg(
        F.col("score_from").alias("score_to"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col(label) == 1).alias("hits"),
    )
    ranges = stored(counts, "score-counts").repartitionByRange("score_from").sortWithinPartitions("score_from")
    first = stored(ranges.mapInArrow(_pooled, STEPS), "steps")
    steps = first.repartition(1).sortWithinPartitions("score_from").mapInArrow(_pooled, STEPS)
    return stored(steps.select("score_from", "score_to", "pairs", (F.col("hits") / F.col("pairs")).alias("chance")), "steps")


def with_chance(df: DataFrame, steps: DataFrame, score: str = "score", out: str = "chance") -> DataFrame:
    """Add the chance of each score: that of the last step beginning at or below it.

    Scores below the first step get its chance; a NULL score, or no steps, gives
    NULL. Steps and scores meet by score range, so each score is compared with few steps.
    """
    # The steps are few enough to be put in order by one task.
    order = Window.orderBy("score_from")
    ends = steps.select(
        F.when(F.row_number().over(order) == 1, float("-inf")).otherwise(F.col("score_from")).alias("_from"),
        F.coalesce(F.lead("score_from").over(order), F.lit(float("inf"))).alias("_until"),
        F.col("chance").alias(out),
    )
    cuts = steps.approxQuantile("score_from", [i / LOOKUP_RANGES for i in range(1, LOOKUP_RANGES)], 1 / (4 * LOOKUP_RANGES))
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    place = lambda rows, column, name: Bucketizer(
        splits=splits, inputCol=column, outputCol=name, handleInvalid="keep"
    ).transform(rows)
    spread = place(place(ends, "_from", "_low"), "_until", "_high")
    spread = spread.withColumn("_range", F.explode(F.sequence(F.col("_low").cast("int"), F.col("_high").cast("int"))))
    ranged = place(df.drop(out), score, "_range").withColumn("_range", F.col("_range").cast("int"))
    inside = (F.col(score) >= F.col("_from")) & (F.col(score) < F.col("_until"))
    joined = ranged.join(spread.drop("_low", "_high").withColumnRenamed("_range", "_r"), (F.col("_range") == F.col("_r")) & inside, "left")
    return joined.drop("_range", "_r", "_from", "_until")
