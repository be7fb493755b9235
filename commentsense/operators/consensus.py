"""What a labeled comment most likely is, and how reliable each crowd worker is.

Expectation-maximisation over all answers: a worker either knows a comment's true
class or guesses by the overall shares of the answers. Each round judges the
comments by their workers, then the workers by their comments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.operators.labels import binarize_labels
from commentsense.session import stored

KINDS = ("positive", "negative", "neither")
ROUNDS = 20
FIRST_RELIABILITY = 0.8
# Every worker starts with ten answers, eight of them known.
PRIOR_KNOWN, PRIOR_ANSWERS = 8, 10


@dataclass
class Consensus:
    comments: DataFrame  # input_id, answers, p_positive, p_negative
    workers: DataFrame  # worker_id, answers, reliability


def _judged(rated: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Each comment's number of answers and class probabilities, given its workers' reliability.

    Against a guess, an answer speaks for its own class by the factor 1 + r / guess
    and leaves the others alone. Sums of logarithms bear any number of answers.
    """
    weight = F.col("n") * F.log1p(F.col("reliability") / F.col("guess"))
    evidence = [F.sum(F.when(F.col("kind") == k, weight).otherwise(0.0)).alias(k) for k in KINDS]
    sums = rated.groupBy("input_id").agg(F.sum("n").alias("answers"), *evidence)
    most = F.greatest(*KINDS)
    likely = {k: F.lit(shares[k]) * F.exp(F.col(k) - most) for k in KINDS}
    return sums.select("input_id", "answers", *[(v / sum(likely.values())).alias(f"p_{k}") for k, v in likely.items()])


def label_consensus(labels: DataFrame, rounds: int = ROUNDS) -> Consensus:
    """Class probabilities of every labeled comment and the reliability of every worker.

    Every row is one answer, repeats included; anything but a clear positive or
    negative label is "neither". The workers are written after each round, so
    the plan stays short.
    """
    targets = binarize_labels(labels.select("input_id", "worker_id", "label_code"))
    kind = F.when(F.col("positive") == 1, KINDS[0]).when(F.col("negative") == 1, KINDS[1]).otherwise(KINDS[2])
    answers = stored(
        targets.groupBy("input_id", "worker_id", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n")), "answers"
    )
    counts = {row["kind"]: row["n"] for row in answers.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    total = sum(counts.values()) or 1
    shares = {k: counts.get(k, 0) / total for k in KINDS}
    share = F.when(F.col("kind") == KINDS[0], shares[KINDS[0]]).when(F.col("kind") == KINDS[1], shares[KINDS[1]])
    guess = (1 - F.col("reliability")) * share.otherwise(shares[KINDS[2]])
    workers = answers.groupBy("worker_id").agg(
        F.sum("n").alias("answers"), F.lit(FIRST_RELIABILITY).alias("reliability")
    )

    def rated() -> DataFrame:
        return answers.join(workers.drop("answers"), "worker_id").withColumn("guess", guess)

    for _ in range(rounds):
        judged = rated().join(_judged(rated(), shares).drop("answers"), "input_id")
        own = F.when(F.col("kind") == KINDS[0], F.col("p_positive")).when(F.col("kind") == KINDS[1], F.col("p_negative"))
        known = own.otherwise(F.col("p_neither")) * F.col("reliability") / (F.col("reliability") + F.col("guess"))
        better = judged.groupBy("worker_id").agg(F.sum("n").alias("answers"), F.sum(F.col("n") * known).alias("known"))
        reliability = (PRIOR_KNOWN + F.col("known")) / (PRIOR_ANSWERS + F.col("answers"))
        workers = stored(better.select("worker_id", "answers", reliability.alias("reliability")), "workers")
    return Consensus(_judged(rated(), shares).drop("p_neither"), workers)
