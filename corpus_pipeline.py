"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, folder): the rows the one before it kept and the
folder of the original tables. Its result is written as Parquet and read again
before the next stage, so a stage can be repeated on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.llm import language_id, near_duplicates, packing, repeated_passages, toxicity
from commentsense.llm.common import read_documents, stored

# A text is rejected if its words' languages are less sure than this on average.
MIN_LANGUAGE_CERTAINTY = 0.5
MAX_TOXICITY = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts whose words belong to no known language for sure.

    Texts that mix languages stay.
    """
    found = language_id.identify(docs, language_id.train(docs), out="_language")
    kept = (F.col("_language.lang") != language_id.UNKNOWN) & (F.col("_language.certainty") >= MIN_LANGUAGE_CERTAINTY)
    return found.where(kept).drop("_language")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the models trained on the folder's labels take for toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score(docs, toxicity.train(docs, labels), out="_toxicity")
    return scored.where(F.col("_toxicity") < MAX_TOXICITY).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once; texts left without words go.

    Cuts inside a character drop its remaining bytes. ``n_chars`` follows the new text.
    """
    cleaned = repeated_passages.remove_repeats(docs, out="_result")
    text = F.when(F.col("_result.n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("_result.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    )
    changed = cleaned.withColumns({"text": text, "n_chars": F.length(text).cast("long")})
    return changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, laid out in training sequences."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the result is stored as well."""
    rows = read_documents(spark, folder)
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, folder), name)
    return rows
