"""Ready-to-run jobs that keep, check and improve the classifiers and their reports.

Like ``table_jobs``, each function takes a SparkSession and the folder holding
the Parquet tables, and leaves its files below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.operators import consensus
from commentsense.operators.rates import corrected_daily_rates
from commentsense.plans import imports, jobs, labeling, model_studies
from commentsense.plans import model as M
from commentsense.session import fresh_dir
from commentsense.sources import tables


def _trained(spark: SparkSession, folder: str) -> jobs.Training:
    comments = tables.read_comments(spark, folder, ["id", "body"])
    return jobs.train_sentiment_models(spark, comments, tables.read_labels(spark, folder), fresh_dir(spark, "train"))


def import_comment_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the stored comments, score them, add the raw dump lines and report by day."""
    model = _trained(spark, folder).model()
    threads = tables.read_threads(spark, folder)
    corpus = fresh_dir(spark, "corpus")
    imports.start_corpus(jobs.score_comments(tables.read_comments(spark, folder), threads, model), corpus)
    imports.import_lines(spark, tables.read_dump_lines(spark, folder), threads, model, corpus)
    return imports.daily_report(imports.scored_comments(spark, corpus))


def evaluate_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and month: how well classifiers trained on earlier months rank its comments."""
    comments = tables.read_comments(spark, folder, ["id", "body", "created_utc"])
    return model_studies.evaluate_over_time(comments, tables.read_labels(spark, folder))


def score_feature_study(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and feature set: what the comment's and the thread's score add to the terms."""
    return model_studies.score_feature_study(
        tables.read_comments(spark, folder), tables.read_threads(spark, folder), tables.read_labels(spark, folder)
    )


def preview_tuned_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, report and group: what changes if the tuned classifiers replace the current ones."""
    comments, labels = tables.read_comments(spark, folder), tables.read_labels(spark, folder)
    tuned = fresh_dir(spark, "tune")
    jobs.tune_sentiment_models(spark, comments.select("id", "body"), labels, tuned, jobs.REG_PARAMS)
    current = _trained(spark, folder).model()
    return model_studies.compare_models(comments, tables.read_threads(spark, folder), current, M.load_model(f"{tuned}/model"))


def corrected_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and day: the flagged rate and the true one that the classifier's known errors suggest."""
    trained = _trained(spark, folder)
    scored = jobs.score_comments(tables.read_comments(spark, folder), tables.read_threads(spark, folder), trained.model())
    limit = F.when(F.col("target") == "positive", M.POS_THRESHOLD).otherwise(M.NEG_THRESHOLD)
    unseen = jobs.holdout_scores(spark, trained).withColumn("flagged", (F.col("score") > limit).cast("double"))
    return corrected_daily_rates(scored, unseen)


def label_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Per labeled comment: how likely it is positive or negative, given all its answers."""
    return consensus.label_consensus(tables.read_labels(spark, folder)).comments


def choose_comments_to_label(spark: SparkSession, folder: str) -> DataFrame:
    """The next 500 comments for the crowd, drawn in favor of those the classifiers are unsure about."""
    comments = tables.read_comments(spark, folder, ["id", "retrieved_on", "body"])
    return labeling.choose_comments_to_label(comments, tables.read_labels(spark, folder), _trained(spark, folder).model())
