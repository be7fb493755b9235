"""What the text operators share: reading documents and cutting lineage at a written table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentsense.session import stored as write_and_read

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Shuffle files of the write are of no more use and are removed right after it.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_and_read(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC32 of a key written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def drawn_rows(df: DataFrame, key: str, rows: int, wanted: int) -> DataFrame:
    """Add ``_draw``, a hash of the key, and keep a few more than ``wanted`` of ``rows`` rows by it.

    The first ``wanted`` of them in its order are an even sample, whatever the other columns hold.
    """
    share = min(1.0, (1.1 * wanted + 100) / max(rows, 1))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return df.withColumn("_draw", draw).where(F.col("_draw") < int(share * (1 << 30)))


DOCUMENTS_PER_RANGE = 10_000


def with_next(docs: DataFrame, key: str, value: str, out_key: str, out: str) -> DataFrame:
    """Add the next row's key and value in ascending ``key`` order; the last row gets the first's.

    Rows are dealt to key ranges of about ``DOCUMENTS_PER_RANGE`` rows and
    ordered within each. Only the first row of each range is looked up across
    ranges. Keys are unique integers.
    """
    n, low, high = docs.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    ranges = max(1, n // DOCUMENTS_PER_RANGE)
    width = max(1, ((high or 0) - (low or 0)) // ranges + 1)
    ranged = docs.withColumn("_range", F.floor((F.col(key) - F.lit(low or 0)) / width))
    order = Window.partitionBy("_range").orderBy(key)
    firsts = ranged.groupBy("_range").agg(F.min(key).alias("_first"))
    after = F.lead("_first").over(Window.orderBy("_range"))
    # One row per range: small enough for one task and for every executor.
    turns = firsts.select("_range", F.coalesce(after, F.lit(low)).alias("_turn"))
    heads = docs.select(F.col(key).alias("_turn"), F.col(value).alias("_head")).join(F.broadcast(turns), "_turn")
    ahead = ranged.withColumns(
        {"_ahead": F.lead(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))).over(order)}
    )
    joined = ahead.join(F.broadcast(heads), "_range", "left")
    inside = F.col("_ahead").isNotNull()
    return joined.withColumns(
        {
            out_key: F.when(inside, F.col("_ahead.k")).otherwise(F.col("_turn")),
            out: F.when(inside, F.col("_ahead.v")).otherwise(F.col("_head")),
        }
    ).drop("_range", "_ahead", "_turn", "_head")
