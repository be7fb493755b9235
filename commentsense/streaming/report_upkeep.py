"""Keep the six reports right while comments are fetched again, edited or removed.

Only the current version of a comment counts, the one fetched last. When a newer
one arrives, the reports' stored sums change by the difference: the new version
enters its groups and the old one leaves those it was in. Nothing is recomputed.

Each micro-batch leaves two small tables below the output folder:

    versions/batch-<n>/   versions that became current, next to those they replaced
    changes/batch-<n>/    what that adds to and takes from the sums of each group

Both are checkpoints (see ``sources.checkpoint``) that depend on earlier batches
alone. A batch that is repeated after a stop finds its finished tables or writes
the same ones, so no change is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.operators.joins import join_submissions
from commentsense.operators.reports import report_groups
from commentsense.session import hadoop_list_dirs
from commentsense.sources.checkpoint import checkpoint_parquet, complete_attempt

# What the reports need of a comment; ``kept`` tells whether it is counted at all.
VERSION = ("retrieved_on", "link_id", "state", "time", "gilded", "comment_score", "kept", "pos", "neg")


def _batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The tables of all complete batches below a folder, or of those before a given one."""
    numbers = sorted(int(name.split("-")[1]) for name in hadoop_list_dirs(spark, folder))
    wanted = [n for n in numbers if before is None or n < before]
    paths = [path for n in wanted if (path := complete_attempt(spark, f"{folder}/batch-{n}"))]
    return spark.read.parquet(*paths) if paths else None


def _replacements(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(id, new, old): comments whose newest version in the batch is newer than any before."""
    version = F.struct(*VERSION)
    newest = batch.groupBy("id").agg(F.max_by(version, "retrieved_on").alias("new"))
    if earlier is None:
        return newest.withColumn("old", F.lit(None).cast(newest.schema["new"].dataType))
    # An id is in each earlier batch once at most, so little could be combined before the shuffle.
    log = earlier.select("id", "new").repartition("id")
    current = log.groupBy("id").agg(F.max_by("new", "new.retrieved_on").alias("old"))
    joined = newest.join(current, "id", "left")
    return joined.where(F.col("old").isNull() | (F.col("new.retrieved_on") > F.col("old.retrieved_on")))


def _changes(replaced: DataFrame, threads: DataFrame) -> DataFrame:
    """What the replacements add to each group's comments and flags; old versions count negative."""
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v"))
    )
    rows = replaced.select(F.inline(sides)).where("v.kept").select("sign", "v.*")
    total = lambda value, name: F.sum(F.col("sign") * value).alias(name)
    return report_groups(
        join_submissions(rows, threads),
        total(F.lit(1), "comments"),
        total(F.col("pos"), "pos"),
        total(F.col("neg"), "neg"),
        measures=("sign", "pos", "neg"),
    )


def current_reports(spark: SparkSession, out_path: str) -> DataFrame:
    """The six reports as of the last batch: report, key, comments, Positive, Negative."""
    changes = _batches(spark, f"{out_path}/changes")
    if changes is None:
        return spark.createDataFrame([], "report string, key string, comments bigint, Positive double, Negative double")
    sums = changes.groupBy("report", "key").agg(*[F.sum(c).alias(c) for c in ("comments", "pos", "neg")])
    share = lambda flag: F.lit(100.0) * F.col(flag) / F.col("comments")
    # A group that lost all its comments is gone.
    left = sums.where("comments > 0")
    return left.select("report", "key", "comments", share("pos").alias("Positive"), share("neg").alias("Negative"))


def stream_report_changes(versions: DataFrame, threads: DataFrame, out_path: str, checkpoint_path: str) -> DataFrame:
    """Bring the reports up to date with all comment versions that have arrived, and return them.

    ``versions`` is a stream with id and the ``VERSION`` columns. The order of
    arrival does not matter, and a version that arrives again changes nothing.
    Run it again later to resume from the checkpoint.
    """
    spark = versions.sparkSession

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = _batches(session, f"{out_path}/versions", before=number)
        replaced = checkpoint_parquet(
            session, f"{out_path}/versions/batch-{number}", lambda: _replacements(batch, earlier)
        )
        checkpoint_parquet(session, f"{out_path}/changes/batch-{number}", lambda: _changes(replaced, threads))

    query = (
        versions.select("id", *VERSION)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_reports(spark, out_path)
