"""Ready-to-run jobs over the ``documents`` table of a folder.

Each job takes (spark, folder), runs one operator of this package over every
whole text and returns one row per document unless its docstring says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    language_model,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    toxicity,
)
from commentsense.llm.common import id_remainder, read_documents, stored, with_next


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes they decode to."""
    ranks = byte_bpe.rank_file_path()
    docs = read_documents(spark, folder).select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint (hex) and the smallest id in its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read_documents(spark, folder))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document: where it stands in which training sequence."""
    pieces = packing.pack(read_documents(spark, folder), packing.tokenizer_path())
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / packing.ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the known languages is held out of training."""
    docs = read_documents(spark, folder)
    held_out = id_remainder("doc_id", 4) == 2
    trained = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), trained)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training for evaluation."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels), out="score")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a scorer that learned from heuristic votes, without labels."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_classifier.train(docs), out="score")
    good = F.col("score") >= 0.5
    return scored.select("doc_id", "score", good.cast("int").alias("predicted"), good.alias("kept"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is held out of training."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 1
    model = language_model.train(docs.where(~held_out))
    scores = language_model.score(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model["total"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and passages removed from each document because they also occur elsewhere."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    cleaned = repeated_passages.remove_repeats(docs, out="result")
    return cleaned.select(
        "doc_id",
        "result.n_bytes",
        "result.n_removed",
        "result.n_spans",
        F.sha2("result.kept", 256).alias("kept_sha256"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they are.

    In the copy, the last half of the characters gives way to the beginning of
    the next document by id. ``near_next`` is the likeness to that document
    itself. For every id divisible by 50, ``n_near`` counts the documents within
    the search radius and ``near_fingerprints`` names them by their fingerprints.
    """
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", "text", "next_id", "next_text")
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))")
    edited = F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half))
    both = pairs.select("doc_id", "next_id", "text", edited.alias("edited")).select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "version_text"),
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "version"]
    prints = stored(fingerprints.fingerprints(both, keys, "version_text"), "fingerprints")
    own = prints.where("version = 0").drop("version")
    copies = prints.where("version = 1").select("doc_id", F.col("print").alias("edited_print"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("print").alias("next_print"))
    near = fingerprints.count_near(own, own.where("doc_id % 50 = 0"))
    counted = own.where("doc_id % 50 = 0").select("doc_id", "print").join(near, "print").drop("print")
    rows = own.join(copies, "doc_id").join(following, "next_id").join(counted, "doc_id", "left")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_hex("print").alias("fingerprint"),
        fingerprints.as_hex("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness("print", "edited_print").alias("near_edited"),
        fingerprints.likeness("print", "next_print").alias("near_next"),
        "n_near",
        F.col("near").alias("near_fingerprints"),
    )


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and the verdict of line-first cleaning."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    judged = quality_rules.clean_lines(docs).select("doc_id", "quality.*")
    return judged.drop("clean_text")


def mark_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words inside passages of the folder's ``benchmark`` items, and which items."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.transform("leaks.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
        "leaks.spans",
    )
