"""Streaming ingest of raw JSON dump lines into their four text forms.

Two queries share the line stream: good lines become rows of a Parquet table
(dump_line_id, id, parsed_text, unigrams, bigrams, trigrams), bad lines go to
a quarantine Parquet table with their file name, line number and raw text.
Both use Spark's file sink, whose commit log makes every micro-batch land
exactly once; with their checkpoints a stopped ingest resumes where it left
off, and no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.plans.corpus import sanitize_strings
from commentsense.session import files_per_batch, stream_source_path
from commentsense.sources.json_lines import parse_comment_lines, quarantine_lines
from commentsense.sources.tables import DUMP_LINE_SCHEMA


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Dump lines as a stream, file by file in listing order."""
    return (
        spark.readStream.schema(DUMP_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger or files_per_batch(spark, path))
        .parquet(stream_source_path(spark, path))
    )


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """The four text forms of every good line whose body is a JSON string."""
    records = parse_comment_lines(lines, keep=["dump_line_id"]).where(F.col("body").isNotNull())
    forms = sanitize_strings(records.select("dump_line_id", "id", "body")).drop("body")
    return forms.select("dump_line_id", "id", "parsed_text", "unigrams", "bigrams", "trigrams")


def _run(df: DataFrame, out_path: str, checkpoint_path: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_tokenize_dump(
    lines: DataFrame, out_path: str, quarantine_path: str, checkpoint_path: str
) -> DataFrame:
    """Process every available line, then return the tokenized table read back."""
    _run(tokenized_lines(lines), out_path, f"{checkpoint_path}/rows")
    _run(quarantine_lines(lines), quarantine_path, f"{checkpoint_path}/quarantine")
    return lines.sparkSession.read.parquet(out_path)
