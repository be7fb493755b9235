"""Crowd labels to two independent 0/1 targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commentsense.functions.keys import target_flag

# Label values of the two targets.
POSITIVE_VALUE = 1
NEGATIVE_VALUE = -1


def binarize_labels(df: DataFrame, label_col: str = "label_code") -> DataFrame:
    """Add ``positive`` and ``negative``.

    A label counts when, trimmed, it reads as the integer 1 (positive) or -1
    (negative). Neutral, "cannot tell", other integers, malformed text and
    NULL give 0 and 0 and stay in the output; nothing raises.
    """
    return df.withColumn(
        "positive", target_flag(label_col, POSITIVE_VALUE).cast("int")
    ).withColumn("negative", target_flag(label_col, NEGATIVE_VALUE).cast("int"))


def label_targets(label_col: str = "label_code") -> list:
    """The two target columns as expressions, for use inside a ``select``."""
    return [
        target_flag(label_col, POSITIVE_VALUE).cast("int").alias("positive"),
        target_flag(label_col, NEGATIVE_VALUE).cast("int").alias("negative"),
    ]

