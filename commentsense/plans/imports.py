"""Add raw dump files to a scored corpus, counting every line once.

A corpus is a folder of runs, one per import (see ``sources.checkpoint``). A run
holds, as parts of one Parquet table:

    part=scored/   scored comments (``jobs.SCORED_COLUMNS``)
    part=bad/      lines that are not one JSON object, as they came
    part=read/     the ledger: which lines of which file the run has read

All parts are committed together. So a run that was stopped counts for nothing,
and the next import reads its lines again; lines of a complete run are never
read twice. Imports into one corpus must not overlap in time.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date
from commentsense.operators.reports import rate
from commentsense.plans.jobs import SCORED_COLUMNS, score_comments
from commentsense.session import stored
from commentsense.sources.checkpoint import complete_attempts
from commentsense.sources.json_lines import DUMP_RECORD_SCHEMA, classify_lines, record_fields

RUN_SCHEMA = (
    "id string, state string, gilded long, time long, title string, comment_score long, story_score long, "
    "pos double, neg double, imported boolean, file_name string, line_no long, line string, "
    "bucket long, lines binary, part string"
)


def _write_run(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy("part").parquet(f"{folder}/run-{uuid.uuid4().hex[:12]}")


def _part(spark: SparkSession, folder: str, part: str, columns: list[str]) -> DataFrame:
    runs = complete_attempts(spark, folder)
    parts = [spark.read.schema(RUN_SCHEMA).parquet(run).where(F.col("part") == part).select(*columns) for run in runs]
    if not parts:
        return spark.createDataFrame([], RUN_SCHEMA).select(*columns)
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows


def start_corpus(scored: DataFrame, folder: str) -> None:
    """Store the comments scored so far as the corpus's first run."""
    _write_run(scored.select(*SCORED_COLUMNS, F.lit(False).alias("imported"), F.lit("scored").alias("part")), folder)


def scored_comments(spark: SparkSession, folder: str) -> DataFrame:
    """All scored comments of the corpus; ``imported`` marks those from dump files."""
    return _part(spark, folder, "scored", [*SCORED_COLUMNS, "imported"])


def bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines set aside by all imports: file_name, line_no, line."""
    return _part(spark, folder, "bad", ["file_name", "line_no", "line"])


def unread_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """The lines that no complete import has read yet.

    The ledger keeps one bit per line, in rows of 32,768 lines, so even a long
    history is small enough for Spark to send it to the lines.
    """
    ledger = _part(spark, folder, "read", ["file_name", "bucket", "lines"])
    seen = ledger.groupBy("file_name", "bucket").agg(F.bitmap_or_agg("lines").alias("_seen"))
    placed = lines.withColumns({"bucket": F.bitmap_bucket_number("line_no"), "_at": F.bitmap_bit_position("line_no")})
    joined = placed.join(seen, ["file_name", "bucket"], "left")
    byte = F.conv(F.hex(F.substring("_seen", (F.col("_at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    read = F.getbit(byte, (F.col("_at") % 8).cast("int")) == 1
    return joined.where(~F.coalesce(read, F.lit(False))).select(*lines.columns)


def import_lines(
    spark: SparkSession, lines: DataFrame, threads: DataFrame, model: PipelineModel, folder: str
) -> None:
    """Score the comments on new lines and add them to the corpus.

    ``lines`` has file_name, line_no and line. Files may come in any order, again,
    or longer than before: only lines not read yet are looked at.
    """
    fresh = classify_lines(unread_lines(spark, lines.select("file_name", "line_no", "line"), folder))
    good = F.col("_kind") == "good"
    fields = [F.when(good, field).alias(f.name) for field, f in zip(record_fields("_json"), DUMP_RECORD_SCHEMA)]
    kept = F.when(F.col("_kind") == "bad", F.col("line")).alias("line")
    fresh = stored(fresh.select("file_name", "line_no", F.col("_kind").alias("kind"), kept, *fields), "fresh-lines")
    if fresh.isEmpty():
        return
    scored = score_comments(fresh.where("kind = 'good'"), threads, model).withColumn("imported", F.lit(True))
    bad = fresh.where("kind = 'bad'").select("file_name", "line_no", "line")
    read = fresh.groupBy("file_name", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines")
    )
    parts = {"scored": scored, "bad": bad, "read": read}
    rows = spark.createDataFrame([], RUN_SCHEMA)
    for name, part in parts.items():
        rows = rows.unionByName(part.withColumn("part", F.lit(name)), allowMissingColumns=True)
    _write_run(rows, folder)


def daily_report(scored: DataFrame) -> DataFrame:
    """Per UTC day: date, comments, imported (those from dump files), Positive, Negative."""
    return scored.groupBy(epoch_to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("imported").alias("imported"),
        rate("pos").alias("Positive"),
        rate("neg").alias("Negative"),
    )
