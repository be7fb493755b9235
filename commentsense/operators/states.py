"""The state dimension: the names that count as a valid state in flair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from commentsense.functions.lexicon import STATE_NAMES


def state_dimension(spark: SparkSession) -> DataFrame:
    """51 rows, one column ``value``: the valid state names."""
    return spark.createDataFrame([(s,) for s in STATE_NAMES], "value string")


def is_valid_state(flair: Column) -> Column:
    """True when flair is exactly one of the state names."""
    return flair.isin(*STATE_NAMES)
