"""Daily sentiment rates kept up to date as scored comments stream in.

The aggregation state (per UTC day: rows, sum of pos, sum of neg) lives in
the query's checkpoint, so a stopped query resumes without counting a row
twice or losing one. Days are grouped by their own creation time, so late
rows (weeks after posting) still count toward their day. The state holds one
row per day, so it stays small however long the stream runs.

Each micro-batch writes the complete daily table into its own new folder
``batch-<id>-<token>``; a batch replayed after a restart writes the same rows
again under a new token. The current result is the latest complete batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date
from commentsense.session import hadoop_list_dirs, hadoop_path_exists


def daily_aggregate(scored: DataFrame, time_col: str = "time") -> DataFrame:
    """Streaming-safe per-day counts and flag sums."""
    return scored.groupBy(epoch_to_date(time_col).alias("date")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("pos").alias("_pos"),
        F.sum("neg").alias("_neg"),
    )


def _rates(daily: DataFrame) -> DataFrame:
    n = F.col("comments")
    return daily.select(
        "date",
        "comments",
        (F.lit(100.0) * F.col("_pos") / n).alias("Positive"),
        (F.lit(100.0) * F.col("_neg") / n).alias("Negative"),
    )


def latest_daily_table(spark, out_path: str) -> DataFrame:
    """The daily rates of the latest complete micro-batch."""
    done = [
        name for name in hadoop_list_dirs(spark, out_path)
        if name.startswith("batch-") and hadoop_path_exists(spark, f"{out_path}/{name}/_SUCCESS")
    ]
    if not done:
        return spark.createDataFrame(
            [], "date date, comments bigint, Positive double, Negative double"
        )
    latest = max(done, key=lambda name: int(name.split("-")[1]))
    return spark.read.parquet(f"{out_path}/{latest}")


def stream_daily_sentiment(
    scored_stream: DataFrame, out_path: str, checkpoint_path: str, time_col: str = "time"
) -> DataFrame:
    """Run the daily aggregation over all available input, then return the result.

    ``scored_stream`` is a streaming DataFrame with ``time``, ``pos`` and
    ``neg``. The query runs with an ``availableNow`` trigger: it processes
    everything present, commits, and stops; running it again later resumes
    from the checkpoint.
    """
    daily = daily_aggregate(scored_stream, time_col)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_path}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        # A shuffle of its own, so that one task writes the days but all tasks update the state.
        _rates(batch).repartition(1).write.mode("errorifexists").parquet(target)

    query = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_daily_table(scored_stream.sparkSession, out_path)
