"""Headered CSV in and out: label exports and the sentiment reports.

Reports go out as a folder holding one headered CSV file (the charts read a
single file) and never overwrite an existing folder. They are read back with
declared column types, so doubles and text survive the round trip unchanged:
titles may hold quotes, commas and line breaks, which is why reading is
multi-line and the quote and escape characters are the same on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quoting used for every report file, on write and on read. Spark trims
# leading and trailing spaces on write unless told not to, which would change
# titles and labels, so both flags are off. A mark of its own for NULL keeps
# it apart from empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def read_label_csv(
    spark: SparkSession,
    path: str,
    id_column: str,
    label_column: str,
) -> DataFrame:
    """Read a labeling-task export with every column as text.

    Only the comment id and the label are kept, renamed ``id`` and ``label``;
    nothing is trimmed or cast. Column names may hold dots (``Input.id``),
    so they are quoted with backticks.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(
        raw[f"`{id_column}`"].alias("id"), raw[f"`{label_column}`"].alias("label")
    )


def write_csv_folder(
    df: DataFrame,
    path: str,
    sort_by: list[str] | None = None,
    single_file: bool = True,
) -> None:
    """Write a headered CSV folder; fails if the folder already exists.

    With ``single_file`` the rows go to one task first, and ``sort_by`` then
    orders them inside that file (sorting before the repartition would not
    survive the shuffle).
    """
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headered CSV folder with declared column types."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def report_schema(key: str, key_type: T.DataType) -> T.StructType:
    """Schema of a one-key sentiment report: key, Positive, Negative."""
    return T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("Positive", T.DoubleType()),
            T.StructField("Negative", T.DoubleType()),
        ]
    )
