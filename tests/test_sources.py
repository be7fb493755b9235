"""Readers and writers: JSON lines, CSV round trips, checkpoints."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from commentsense.sources.checkpoint import checkpoint_parquet, complete_attempt
from commentsense.sources.csv_io import CSV_OPTIONS, read_csv_folder, read_label_csv, report_schema, write_csv_folder
from commentsense.sources.json_lines import parse_comment_lines, quarantine_lines

# Made-up dump lines for the test, including deliberately broken ones.
LINES = [
    (1, '{"id":"a","link_id":"t3_x","body":"caf\\u00e9","created_utc":5,"score":-2,"gilded":0}'),
    (2, '{"score":"12","id":"b","body":null,"created_utc":7}'),
    (3, '{"id":"c","score":12.0,"body":"x"}'),
    (4, "{'id': 'd', 'body': 'single quotes'}"),
    (5, '[{"id":"e"}]'),
    (6, '{"id":"f","body":"trunc'),
    (7, "   "),
    (8, ""),
    (9, '{"id":"g","body":5}'),
    (10, '{"id":"h"} trailing'),
    (11, '{"id":"i"}\r'),
    (12, '\t{"id":"j"}'),
    (13, '{"id":"k"}{"id":"l"}'),
    (14, '{"id":"m"} x}'),
    (15, '{"id":"n"},{"id":"o"}'),
    (16, '{"id":"p"}]'),
    (17, '{"id":"q","id":"r"}'),
    (18, '{"id":"s"},"end-of-line"'),
    (19, '{"id":"t"},"x"] rubbish'),
]


def _lines(spark):
    rows = [(i, "f.json.bz2", i, line) for i, line in LINES]
    return spark.createDataFrame(rows, "dump_line_id long, file_name string, line_no long, line string")


def test_json_lines_strict_and_typed(spark):
    lines = _lines(spark)
    good = {r.dump_line_id: r for r in parse_comment_lines(lines, keep=["dump_line_id"]).collect()}
    assert set(good) == {1, 2, 3, 9, 11, 12}
    assert good[1].body == "café" and good[1].score == -2 and good[1].created_utc == 5
    assert good[2].score is None and good[2].body is None and good[2].created_utc == 7
    assert good[3].score is None and good[3].body == "x"
    assert good[9].body is None
    bad = sorted(r.dump_line_id for r in quarantine_lines(lines).collect())
    assert bad == [4, 5, 6, 10, 13, 14, 15, 16, 17, 18, 19]


def test_report_csv_round_trip(spark, tmp_path):
    rows = [('say "hi", ok', 1 / 3, 2.5), ("line\nbreak", 0.1 + 0.2, 0.0), (" padded ", 100.0, 1e-17), ("é", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "title string, Positive double, Negative double")
    path = str(tmp_path / "total")
    write_csv_folder(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_csv_folder(spark, path, report_schema("title", T.StringType()))
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_csv_folder(df, path)


def test_day_report_file_is_sorted(spark, tmp_path):
    import datetime as dt

    days = [(dt.date(2018, 10, d), float(d), 0.0) for d in (9, 3, 27, 1, 14)]
    df = spark.createDataFrame(days, "date date, Positive double, Negative double").repartition(3)
    path = str(tmp_path / "day")
    write_csv_folder(df, path, sort_by=["date"])
    back = [r.date for r in read_csv_folder(spark, path, report_schema("date", T.DateType())).collect()]
    assert back == sorted(back)


def test_label_csv_keeps_text(spark, tmp_path):
    # Made-up label export rows for the test.
    rows = [("c1", " 1"), ("c2", None), ("c3", "1.0"), ("c4", "")]
    path = str(tmp_path / "labels")
    spark.createDataFrame(rows, "`task.id` string, answer string").write.options(**CSV_OPTIONS).csv(path)
    got = sorted(read_label_csv(spark, path, "task.id", "answer").collect(), key=lambda r: r.id)
    assert [(r.id, r.label) for r in got] == rows


def test_checkpoint_reuses_complete_and_ignores_partial(spark, tmp_path):
    folder = str(tmp_path / "ckpt")
    os.makedirs(os.path.join(folder, "run-000partial"))
    calls = []

    def compute():
        calls.append(1)
        return spark.range(10).withColumnRenamed("id", "x")

    first = checkpoint_parquet(spark, folder, compute)
    assert sorted(r.x for r in first.collect()) == list(range(10)) and len(calls) == 1
    again = checkpoint_parquet(spark, folder, compute)
    assert again.count() == 10 and len(calls) == 1
    assert complete_attempt(spark, folder).split("/")[-1] != "run-000partial"


def test_reports_are_one_file_unless_asked_for_in_parts(spark, tmp_path):
    from commentsense.plans.jobs import write_reports

    rows = [("title", f"t{i}", 1, 50.0, 0.0) for i in range(40)] + [("date", "2018-10-01", 3, 10.0, 20.0)]
    report = spark.createDataFrame(rows, "report string, key string, comments long, Positive double, Negative double")
    write_reports(report.repartition(4), str(tmp_path), in_parts=("title",))
    total_files = [f for f in os.listdir(tmp_path / "total") if f.endswith(".csv")]
    day_files = [f for f in os.listdir(tmp_path / "day") if f.endswith(".csv")]
    assert len(total_files) > 1 and len(day_files) == 1
    back = read_csv_folder(spark, str(tmp_path / "total"), report_schema("title", T.StringType()))
    assert back.count() == 40
