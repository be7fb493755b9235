"""Studies of the classifiers: do they hold up over time, would further features or new models help?

Some fit many small models. These fits run side by side as Spark jobs, their
scores on unseen rows are gathered in one table, and one pass over it gives
every area under the ROC curve.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.functions.keys import epoch_to_date
from commentsense.operators.joins import join_submissions
from commentsense.operators.reports import report_groups
from commentsense.operators.roc import auc_by
from commentsense.operators.split import half_of
from commentsense.plans import model as M
from commentsense.plans.corpus import scoring_rows, training_rows
from commentsense.session import stored

FITS_AT_ONCE = 8
FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "terms": (),
    "terms+comment_score": ("comment_score",),
    "terms+story_score": ("story_score",),
    "terms+both": ("comment_score", "story_score"),
}


def _unseen_scores(train: DataFrame, test: DataFrame, target: str, names: dict[str, str]) -> DataFrame:
    """Fit on one vectorized table, score another: (names..., score, label)."""
    scored = M.train_classifier(train, target).transform(test)
    columns = [F.lit(value).alias(name) for name, value in names.items()]
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"), F.col(target).alias("label"))


def _areas(fits: list[Callable[[], DataFrame]], by: list[str]) -> dict[tuple, float | None]:
    """Run the fits side by side and measure all of them in one pass."""
    if not fits:
        return {}
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(lambda fit: fit(), fits))
    return {tuple(row[name] for name in by): row["auc"] for row in auc_by(scores, by).collect()}


def evaluate_over_time(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on all earlier months and test on the next one, for every month but the first.

    One row per target and UTC month with labeled rows: target, month (its first
    day), train_rows, test_rows, test_positives, auc. Vocabulary and classifier
    come from earlier months alone. The area is NULL if either side lacks a
    class or no term is frequent enough.

    Terms are counted once per month; a month's vocabulary sums the counts
    before it, so texts are not read again for each month.
    """
    rows = training_rows(comments, labels, keep=("created_utc",))
    month = F.trunc(epoch_to_date("created_utc"), "month")
    rows = stored(rows.withColumn("month", month).where("month IS NOT NULL"), "months")
    terms = rows.select("month", F.explode(F.array_distinct("terms")).alias("term"))
    counts = stored(terms.groupBy("month", "term").agg(F.count(F.lit(1)).alias("rows")), "month-terms")
    # One row per calendar month.
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(t).alias(t) for t in M.TARGETS])
    sizes = sorted(sizes.collect(), key=lambda row: row["month"])

    fits, table = [], []
    for i, now in enumerate(sizes[1:], 1):
        seen = sum(row["rows"] for row in sizes[:i])
        earlier = counts.where(F.col("month") < F.lit(now["month"])).groupBy("term").agg(F.sum("rows").alias("rows"))
        vocabulary = M.most_frequent_terms(earlier)
        known = {t: sum(row[t] for row in sizes[:i]) for t in M.TARGETS}
        wanted = [t for t in M.TARGETS if 0 < known[t] < seen and 0 < now[t] < now["rows"]]
        if wanted and not vocabulary.isEmpty():
            vectors = M.vocabulary_model(vocabulary).transform(rows)
            train, test = (vectors.where(side) for side in (F.col("month") < now["month"], F.col("month") == now["month"]))
            fits += [
                lambda train=train, test=test, target=target, name=str(now["month"]): _unseen_scores(
                    train, test, target, {"target": target, "month": name}
                )
                for target in wanted
            ]
        table += [(t, now["month"], seen, now["rows"], now[t]) for t in M.TARGETS]
    areas = _areas(fits, ["target", "month"])
    return rows.sparkSession.createDataFrame(
        [(*row, areas.get((row[0], str(row[1])))) for row in table],
        "target string, month date, train_rows bigint, test_rows bigint, test_positives bigint, auc double",
    )


def score_feature_study(comments: DataFrame, threads: DataFrame, labels: DataFrame, seed: int = 42) -> DataFrame:
    """Does the comment's or the thread's score help the classifiers as a feature?

    Labeled comments with a thread are split in halves by comment id, once per
    target. For each feature set a classifier is fitted on one half and tested on
    the other: target, features, train_rows, test_rows, auc, gain over the
    terms alone. The area is NULL if a half lacks a class.
    """
    labeled = stored(training_rows(comments, labels, keep=("link_id", "score")), "labeled")
    vocab = M.vocabulary_model(M.fit_vocabulary(labeled), output_col="term_features")
    joined = join_submissions(labeled.withColumnRenamed("score", "comment_score"), threads)
    columns = ["id", "terms", "comment_score", "story_score", *M.TARGETS]
    halves = {f"{target}_half": half_of(F.col("id"), target, seed) for target in M.TARGETS}
    rows = vocab.transform(stored(joined.select(*columns).withColumns(halves), "study"))

    sizes = {}
    for target in M.TARGETS:
        sides = rows.groupBy(f"{target}_half").agg(F.count(F.lit(1)), F.sum(target)).collect()
        sizes[target] = {half: (n, positives) for half, n, positives in sides}
    mixed = lambda target, half: 0 < sizes[target].get(half, (0, 0))[1] < sizes[target][half][0]

    def fit(target: str, name: str) -> DataFrame:
        inputs = ["term_features", *FEATURE_SETS[name]]
        vectors = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
        train, test = (vectors.where(F.col(f"{target}_half") == half) for half in ("train", "test"))
        return _unseen_scores(train, test, target, {"target": target, "features": name})

    fits = [
        lambda target=target, name=name: fit(target, name)
        for target in M.TARGETS
        if mixed(target, "train") and mixed(target, "test")
        for name in FEATURE_SETS
    ]
    areas = _areas(fits, ["target", "features"])
    table = []
    for target in M.TARGETS:
        plain = areas.get((target, "terms"))
        for name in FEATURE_SETS:
            auc = areas.get((target, name))
            gain = None if auc is None or plain is None else auc - plain
            table.append((target, name, *(sizes[target].get(half, (0, 0))[0] for half in ("train", "test")), auc, gain))
    return rows.sparkSession.createDataFrame(
        table, "target string, features string, train_rows bigint, test_rows bigint, auc double, gain double"
    )


def compare_models(comments: DataFrame, threads: DataFrame, current: PipelineModel, new: PipelineModel) -> DataFrame:
    """How every sentiment report would change with new classifiers.

    One row per target, report and group: comments, current_rate and new_rate
    (percent flagged), gained and lost (comments that only the new or only the
    current classifier flags). Both score each comment in the same pass.
    """
    scored = M.probabilities(scoring_rows(comments), current).withColumnsRenamed({"p_pos": "now_pos", "p_neg": "now_neg"})
    scored = M.probabilities(scored, new).drop("terms")
    limits = {"pos": M.POS_THRESHOLD, "neg": M.NEG_THRESHOLD}
    now = {f: F.col(f"now_{f}") > limit for f, limit in limits.items()}
    then = {f: F.col(f"p_{f}") > limit for f, limit in limits.items()}
    kinds = {"now": lambda f: now[f], "new": lambda f: then[f], "gained": lambda f: then[f] & ~now[f], "lost": lambda f: now[f] & ~then[f]}
    flags = {f"{f}_{kind}": flag(f) for f in limits for kind, flag in kinds.items()}
    counted = join_submissions(scored.withColumns(flags).drop("now_pos", "now_neg", "p_pos", "p_neg"), threads)
    totals = [F.count_if(name).alias(name) for name in flags]
    groups = report_groups(counted, F.count(F.lit(1)).alias("comments"), *totals, measures=tuple(flags))
    share = lambda name: 100 * F.col(name) / F.col("comments")
    targets = [
        F.struct(
            F.lit(target).alias("target"),
            share(f"{f}_now").alias("current_rate"),
            share(f"{f}_new").alias("new_rate"),
            F.col(f"{f}_gained").alias("gained"),
            F.col(f"{f}_lost").alias("lost"),
        )
        for target, f in zip(M.TARGETS, limits)
    ]
    rows = groups.select("report", "key", "comments", F.inline(F.array(*targets)))
    return rows.select("target", "report", "key", "comments", "current_rate", "new_rate", "gained", "lost")
