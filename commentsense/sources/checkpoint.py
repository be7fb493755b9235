"""Parquet checkpoints that a restarted job can trust.

Each attempt writes into its own ``run-<id>`` folder below the checkpoint
folder. Spark's committer moves task output into place and writes
``_SUCCESS`` only when the whole job has committed, so a folder with that
marker is complete and one without it is the leftover of a stopped attempt.
A restart reuses the first complete attempt and never reads a partial one.
Nothing is deleted: leftovers stay for the operator to inspect.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commentsense.session import hadoop_list_dirs, hadoop_path_exists


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all complete attempts below ``folder``."""
    runs = [f"{folder}/{name}" for name in hadoop_list_dirs(spark, folder) if name.startswith("run-")]
    return [run for run in runs if hadoop_path_exists(spark, f"{run}/_SUCCESS")]


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the first complete attempt below ``folder``, if any."""
    return next(iter(complete_attempts(spark, folder)), None)


def checkpoint_parquet(
    spark: SparkSession,
    folder: str,
    compute: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Return the checkpointed rows, computing and writing them only when needed.

    ``compute`` is called only when no complete attempt exists. The returned
    DataFrame always reads the Parquet files back, so its lineage starts at
    the checkpoint and a lost executor never recomputes the upstream job.
    """
    done = complete_attempt(spark, folder)
    if done is None:
        done = f"{folder}/run-{uuid.uuid4().hex[:12]}"
        writer = compute().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)
