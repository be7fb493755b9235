"""Streaming scoring: comments scored with the saved model as they arrive.

Each micro-batch tokenizes its eligible comments, applies the saved
vocabulary and both classifiers (one pipeline, one pass), joins the narrow
scored rows to the static thread table and appends them to a Parquet table.
The file sink's commit log and the checkpoint make a restarted query resume
with no row lost or written twice. Late comments are scored like any other:
scoring needs no event-time state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentsense.plans import model as M
from commentsense.plans.jobs import score_comments
from commentsense.session import files_per_batch, stream_source_path
from commentsense.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA


def read_comment_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Comments as a stream in stored (arrival) order, with the declared schema."""
    return (
        spark.readStream.schema(COMMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger or files_per_batch(spark, path))
        .parquet(stream_source_path(spark, path))
        .select(*COMMENT_COLUMNS)
    )


def stream_score_comments(
    comments: DataFrame, threads: DataFrame, model_path: str, out_path: str, checkpoint_path: str
) -> DataFrame:
    """Score all available comments into ``out_path``, then return the table read back."""
    model = M.load_model(model_path)
    scored = score_comments(comments, threads, model)
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return comments.sparkSession.read.parquet(out_path)
