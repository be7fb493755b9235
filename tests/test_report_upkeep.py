"""Reports kept by changes equal those computed afresh from each comment's current version."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from commentsense.operators.joins import join_submissions
from commentsense.operators.reports import six_reports
from commentsense.streaming.report_upkeep import _replacements, current_reports, stream_report_changes

SCHEMA = (
    "id string, retrieved_on long, link_id string, state string, time long, gilded long, comment_score long, "
    "kept boolean, pos double, neg double"
)


def test_changes_equal_recomputation(spark, tmp_path):
    """Made-up versions that arrive late, again and in any order, over two runs."""
    rng = random.Random(12)
    rows = {}
    for _ in range(400):
        key = (f"c{rng.randrange(90)}", rng.randrange(6))
        rows[key] = (
            *key, rng.choice(["t3_x", "t3_y", "t3_z"]), rng.choice([None, "Ohio", "ohio"]), 86_400 * rng.randrange(3),
            rng.randrange(2), rng.randrange(3), rng.random() < 0.8, float(rng.randrange(2)), float(rng.randrange(2)),
        )
    arrived = list(rows.values()) + rng.sample(list(rows.values()), 60)
    rng.shuffle(arrived)
    threads = spark.createDataFrame([("x", "X", 1), ("y", "Y", 2), ("y", "Y", 3)], "id string, title string, score long")
    source = str(tmp_path / "source")

    def arrive(part):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return stream_report_changes(stream, threads, str(tmp_path / "out"), str(tmp_path / "progress"))

    for start in (0, 100, 200):
        arrive(arrived[start : start + 100])
    run()
    arrive(arrived[300:])
    got = run()

    newest = {}
    for row in arrived:
        newest[row[0]] = max(newest.get(row[0], row), row, key=lambda r: r[1])
    current = spark.createDataFrame([r for r in newest.values() if r[7]], SCHEMA)
    want = six_reports(join_submissions(current.drop("retrieved_on", "kept"), threads))
    plain = lambda df: sorted(map(str, df.select("report", "key", "comments", "Positive", "Negative").collect()))
    assert plain(got) == plain(want) and got.count() > 10
    assert plain(run()) == plain(want)


def test_removed_comment_leaves_its_groups(spark, tmp_path):
    threads = spark.createDataFrame([("x", "X", 1)], "id string, title string, score long")
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    assert current_reports(spark, out).count() == 0
    for fetched, kept in ((1, True), (2, False)):
        row = ("a", fetched, "t3_x", None, 0, 0, 0, kept, 1.0, 0.0)
        spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        reports = stream_report_changes(stream, threads, out, str(tmp_path / "progress"))
        assert reports.agg(F.count("comments")).first()[0] == (5 if kept else 0)


def test_each_arriving_version_is_read_once(spark):
    """Versions come with text measures, so reading a batch again doubles the costly part of it."""
    version = lambda key, fetched: (key, fetched, "t3_x", None, 0, 0, 0, True, 1.0, 0.0)
    log = spark.createDataFrame([version("a", 1), version("b", 5), version("c", 1)], SCHEMA)
    earlier = log.select("id", F.struct(*log.columns[1:]).alias("new"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    arrived = [version("a", 2), version("a", 3), version("b", 4), version("d", 1)]
    batch = spark.createDataFrame(arrived, SCHEMA).mapInArrow(counted, SCHEMA)
    rows = _replacements(batch, earlier).collect()
    assert {r.id: (r.new.retrieved_on, r.old and r.old.retrieved_on) for r in rows} == {"a": (3, 1), "d": (1, None)}
    assert read.value == len(arrived)
