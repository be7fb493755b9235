"""Streaming jobs: equal to their batch versions, and resumable without repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commentsense.plans import table_jobs as Q
from commentsense.session import files_per_batch
from commentsense.sources.tables import COMMENT_SCHEMA, DUMP_LINE_SCHEMA, read_comments, read_dump_lines
from commentsense.streaming.daily_sentiment import daily_aggregate, stream_daily_sentiment
from commentsense.streaming.score_comments import read_comment_stream
from commentsense.streaming.tokenize_dump import read_line_stream, stream_tokenize_dump


def _split_copy(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files of consecutive rows so a stream sees several arrivals."""
    with_n = df.withColumn("_n", F.monotonically_increasing_id())
    for k in range(parts):
        with_n.where(F.pmod(F.col("_n"), F.lit(parts)) == k).drop("_n").coalesce(1).write.parquet(f"{folder}/part{k}")


def test_tokenize_stream_resumes_without_repeats(spark, sf001, tmp_path):
    lines = read_dump_lines(spark, sf001)
    src = tmp_path / "src"
    _split_copy(spark, lines, str(src), 2)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, quarantine, ckpt = str(tmp_path / "rows"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    (src / "part0").rename(incoming / "part0")
    first = stream_tokenize_dump(read_line_stream(spark, str(incoming) + "/*"), out, quarantine, ckpt).count()
    (src / "part1").rename(incoming / "part1")
    result = stream_tokenize_dump(read_line_stream(spark, str(incoming) + "/*"), out, quarantine, ckpt)
    batch = Q.tokenize_comment_dump(spark, sf001)
    assert 0 < first < result.count()
    assert sorted(result.collect()) == sorted(batch.collect())
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("dump_line_id").distinct().count() > 0


def test_daily_stream_equals_batch_and_resumes(spark, sf001, tmp_path):
    comments = read_comments(spark, sf001)
    scored_batch = comments.where(F.col("body").isNotNull()).select(
        F.col("created_utc").alias("time"),
        (F.length("body") % 3 == 0).cast("double").alias("pos"),
        (F.length("body") % 5 < 3).cast("double").alias("neg"),
    )
    src = tmp_path / "src"
    _split_copy(spark, comments, str(src), 2)
    incoming = tmp_path / "incoming"
    incoming.mkdir()

    def stream():
        s = spark.readStream.schema(COMMENT_SCHEMA).parquet(str(incoming) + "/*")
        return s.where(F.col("body").isNotNull()).select(
            F.col("created_utc").alias("time"),
            (F.length("body") % 3 == 0).cast("double").alias("pos"),
            (F.length("body") % 5 < 3).cast("double").alias("neg"),
        )

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    (src / "part0").rename(incoming / "part0")
    stream_daily_sentiment(stream(), out, ckpt)
    (src / "part1").rename(incoming / "part1")
    result = stream_daily_sentiment(stream(), out, ckpt)
    want = daily_aggregate(scored_batch).select(
        "date", "comments", (100.0 * F.col("_pos") / F.col("comments")).alias("Positive"),
        (100.0 * F.col("_neg") / F.col("comments")).alias("Negative"),
    )
    assert sorted(result.collect()) == sorted(want.collect())


def test_score_stream_equals_batch_and_resumes(spark, sf001, tmp_path):
    from commentsense.plans import jobs
    from commentsense.plans import model as M
    from commentsense.sources.tables import read_labels, read_threads
    from commentsense.streaming.score_comments import read_comment_stream, stream_score_comments

    comments = read_comments(spark, sf001)
    threads = read_threads(spark, sf001)
    model = jobs.fit_once(spark, comments, read_labels(spark, sf001), str(tmp_path / "fit"))
    model_path = str(tmp_path / "model")
    M.save_model(model, model_path)
    src = tmp_path / "src"
    _split_copy(spark, comments, str(src), 2)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, ckpt = str(tmp_path / "rows"), str(tmp_path / "ckpt")
    (src / "part0").rename(incoming / "part0")
    first = stream_score_comments(
        read_comment_stream(spark, str(incoming) + "/*"), threads, model_path, out, ckpt
    ).count()
    (src / "part1").rename(incoming / "part1")
    result = stream_score_comments(read_comment_stream(spark, str(incoming) + "/*"), threads, model_path, out, ckpt)
    batch = jobs.score_comments(comments, threads, M.load_model(model_path))
    assert 0 < first < result.count()
    assert sorted(result.collect()) == sorted(batch.collect())


@pytest.mark.parametrize(("read", "schema"), [(read_comment_stream, COMMENT_SCHEMA), (read_line_stream, DUMP_LINE_SCHEMA)])
def test_a_long_backlog_takes_few_batches_and_no_row_is_lost(spark, tmp_path, read, schema):
    folder, sizes = str(tmp_path / "source"), []
    name = schema[0].name
    rows = spark.range(20, numPartitions=20).select(F.col("id").cast(schema[0].dataType).alias(name))
    rows.select(*[F.col(name) if f.name == name else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(folder)
    query = read(spark, folder).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    query.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()
    assert sum(sizes) == 20 and 1 < len(sizes) <= 8


def test_a_batch_has_a_file_for_every_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for number in range(8 * cores + 1):
        (tmp_path / f"part-{number}.parquet").touch()
        if number + 1 in (1, cores, 8 * cores):
            assert files_per_batch(spark, str(tmp_path)) == cores
    assert files_per_batch(spark, str(tmp_path)) == 2 * cores
