"""Raw JSON comment lines to typed rows, with bad lines set aside.

A dump line is good when it parses as exactly one strict JSON object (double
quotes only, no NaN, no leading zeros, nothing after the closing brace).
Fields are taken by name from a declared record schema: a string field keeps
only JSON strings, an integer field only JSON integers, and anything else
(a quoted number, ``12.0``, an object) gives NULL for that field alone.

Parsing uses Spark's built-in JSON-to-variant parser, once per line, so it is
a narrow map over the line table with no Python and no schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fields a comment record in a dump carries, and their types.
DUMP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("gilded", T.LongType()),
    ]
)

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(v: Column, name: str, dtype: T.DataType) -> Column:
    raw = F.variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(v, f"$.{name}", "string"))
    if isinstance(dtype, T.LongType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.variant_get(v, f"$.{name}", "bigint"))
    raise TypeError(f"unsupported field type {dtype!r} for {name}")


def record_fields(json_col: str = "_json", schema: T.StructType = DUMP_RECORD_SCHEMA) -> list[Column]:
    """The schema's fields, taken by name from a parsed line."""
    return [_field(F.col(json_col), f.name, f.dataType).alias(f.name) for f in schema.fields]


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_json`` (the parsed variant) and ``_kind`` ('blank', 'bad' or 'good')."""
    line = F.col(line_col)
    # The parser stops after the first value. As the first item of an array whose
    # second one is the line's own digest, a line passes only if nothing else stands on it.
    end = F.md5(line)
    framed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), end, F.lit('"]')))
    parsed = F.variant_get(framed, "$[0]", "variant")
    alone = F.try_variant_get(framed, "$[1]", "string") == end
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT") & alone, F.lit(False))
    kind = (
        F.when(line.isNull() | line.rlike(r"^\s*$"), F.lit("blank"))
        .when(is_object, F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return lines.withColumn("_json", parsed).withColumn("_kind", kind)


def parse_comment_lines(
    lines: DataFrame,
    keep: list[str],
    schema: T.StructType = DUMP_RECORD_SCHEMA,
    line_col: str = "line",
) -> DataFrame:
    """Typed comment rows from the good lines; ``keep`` columns of the line table stay."""
    classified = classify_lines(lines, line_col)
    good = classified.where(F.col("_kind") == "good")
    return good.select(*keep, *record_fields("_json", schema))


def quarantine_lines(
    lines: DataFrame,
    keep: tuple[str, ...] = ("dump_line_id", "file_name", "line_no", "line"),
    line_col: str = "line",
) -> DataFrame:
    """The lines that are neither blank nor one strict JSON object, as they came."""
    classified = classify_lines(lines, line_col)
    return classified.where(F.col("_kind") == "bad").select(*keep)


def read_json_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of JSON-lines files, plain or compressed.

    The codec follows the file extension (``.bz2`` files are decompressed, and
    bzip2 stays splittable, so a large dump is read by many tasks). Returns
    one row per line: file_name, line; classify and parse it with
    ``parse_comment_lines`` and ``quarantine_lines``.
    """
    text = spark.read.text(path)
    return text.select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_comment_json(
    spark: SparkSession, path: str, schema: T.StructType = DUMP_RECORD_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Typed comment records and the quarantined bad lines of JSON-lines files."""
    lines = read_json_line_files(spark, path)
    return (
        parse_comment_lines(lines, keep=["file_name"], schema=schema),
        quarantine_lines(lines, keep=("file_name", "line")),
    )
