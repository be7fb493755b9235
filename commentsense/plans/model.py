"""Vocabulary, classifiers, cross-validation and scoring.

The model is a term-presence vocabulary and two independent binary logistic
regressions, "positive" and "negative", each with its own threshold. Both
classifiers are applied in one pass over the corpus: the vocabulary and the
two models are chained in one ``PipelineModel`` with distinct output
columns, so no self-join of scored copies is needed.

Sizes that reach the driver are bounded: the vocabulary is capped (262,144
terms by default, as Spark's own ``CountVectorizer``), and the coefficient
vectors have one entry per vocabulary term.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentsense.operators.ranking import first_k_by_hash
from commentsense.operators.roc import auc_by
from commentsense.operators.split import assign_folds
from commentsense.session import fresh_dir, input_files, stored

MIN_DF = 5
VOCAB_SIZE = 1 << 18
MAX_ITER = 10
REG_PARAM = 1.0
FOLDS = 5
# Strict probability thresholds of the two flags.
POS_THRESHOLD = 0.2
NEG_THRESHOLD = 0.25

# Stored bytes of training rows that one task of a fit reads.
FIT_PART_BYTES = 32 << 20

TARGETS = ("positive", "negative")
THRESHOLDS = {"positive": POS_THRESHOLD, "negative": NEG_THRESHOLD}
_SHORT = {"positive": "pos", "negative": "neg"}


def term_document_counts(training: DataFrame, terms: str = "terms") -> DataFrame:
    """(term, rows): the number of rows whose terms contain each term at least once."""
    present = training.select(F.explode(F.array_distinct(F.col(terms))).alias("term"))
    return present.groupBy("term").agg(F.count(F.lit(1)).alias("rows"))


def fit_vocabulary(
    training: DataFrame, min_df: int = MIN_DF, vocab_size: int = VOCAB_SIZE, terms: str = "terms"
) -> DataFrame:
    """Terms found in at least ``min_df`` rows; the ``vocab_size`` most frequent if more qualify."""
    return most_frequent_terms(term_document_counts(training, terms), min_df, vocab_size)


def most_frequent_terms(counts: DataFrame, min_df: int = MIN_DF, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The vocabulary of a table of terms and row counts.

    The cut is found from a histogram of row counts (one row per distinct
    count, collected). Terms above the cut are all kept; among terms tied at
    the cut, those with the smallest seeded hash fill the remaining places,
    so the vocabulary is reproducible and no task ever merges every
    partition's candidates.
    """
    counts = stored(counts.where(F.col("rows") >= min_df), "term-counts")
    histogram = sorted(
        ((r["rows"], r["n"]) for r in counts.groupBy("rows").agg(F.count(F.lit(1)).alias("n")).collect()),
        reverse=True,
    )
    if sum(n for _, n in histogram) <= vocab_size:
        return counts
    above = 0
    for rows, n in histogram:
        if above + n >= vocab_size:
            cut, need = rows, vocab_size - above
            break
        above += n
    ties = first_k_by_hash(counts.where(F.col("rows") == cut), need, ["term"])
    return counts.where(F.col("rows") > cut).unionByName(ties)


def vocabulary_model(
    vocabulary: DataFrame, input_col: str = "terms", output_col: str = "features"
) -> CountVectorizerModel:
    """A binary ``CountVectorizerModel`` over a fitted vocabulary (bounded in size)."""
    terms = [r["term"] for r in vocabulary.orderBy(F.col("rows").desc(), F.col("term").asc()).collect()]
    if not terms:
        raise ValueError("the vocabulary is empty: no term reaches the minimum row count")
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol=input_col, outputCol=output_col, binary=True
    )


def classifier(
    label_col: str, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER
) -> LogisticRegression:
    """L2 logistic regression on standardized term presence."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
    )


def train_classifier(train: DataFrame, label_col: str) -> LogisticRegressionModel:
    """One plain fit on vectorized rows."""
    data = train.withColumn(label_col, F.col(label_col).cast("double"))
    return classifier(label_col).fit(data)


def _stored_for_fits(rows: DataFrame) -> DataFrame:
    """Training rows written once and read back in few large partitions.

    In every iteration of a fit each partition sends a gradient as long as the
    vocabulary. With partitions of a fixed size, these stay in proportion to the
    rows, however many partitions the rows were shuffled into.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "folds")
    rows.write.parquet(path)
    size = sum(length for _, length, _ in input_files(spark, path))
    return spark.read.schema(rows.schema).parquet(path).coalesce(max(1, -(-size // FIT_PART_BYTES)))


@dataclass
class CrossValidated:
    model: LogisticRegressionModel
    mean_auc: float | None
    fold_aucs: list[float | None]
    reg_param: float = REG_PARAM
    max_iter: int = MAX_ITER
    # Mean AUC of every setting, in the order of the grid.
    mean_aucs: tuple[float | None, ...] = ()


def cross_validate(
    train: DataFrame,
    label_col: str,
    folds: int = FOLDS,
    seed: int = 42,
    parallelism: int = FOLDS + 1,
    grid: Sequence[tuple[float, int]] = ((REG_PARAM, MAX_ITER),),
) -> CrossValidated:
    """Cross-validation by exact AUC over a grid of (regParam, maxIter), then a refit.

    Folds are stratified by label and keep all rows of a comment together (see
    ``assign_folds``). Each fold is scored by a model fitted on the other folds;
    fold AUCs are exact (ties count one half) and come from one pass over all
    scores. The setting with the best mean
    AUC, the first of equal ones, is refitted on the whole training half.
    Fits are independent and run as concurrent Spark jobs.
    """
    data = train.withColumn(label_col, F.col(label_col).cast("double"))
    data = _stored_for_fits(assign_folds(data, label_col, folds=folds, seed=seed)).persist()
    try:
        # Each concurrent fit gets its own estimator, so no parameter object
        # is shared between threads.
        def fold_scores(place: int, fold: int) -> DataFrame:
            fitted = classifier(label_col, *grid[place]).fit(data.where(F.col("fold") != fold))
            scored = fitted.transform(data.where(F.col("fold") == fold))
            return scored.select(
                F.lit(place).alias("place"), "fold", vector_to_array("probability")[1].alias("score"), F.col(label_col).alias("label")
            )

        def mean(aucs: list[float | None]) -> float | None:
            known = [a for a in aucs if a is not None]
            return sum(known) / len(known) if known else None

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            # With one setting the refit need not wait for the folds.
            early = pool.submit(classifier(label_col, *grid[0]).fit, data) if len(grid) == 1 else None
            tries = [pool.submit(fold_scores, place, i) for place in range(len(grid)) for i in range(folds)]
            scores = reduce(DataFrame.unionByName, [tried.result() for tried in tries])
            found = {(r["place"], r["fold"]): r["auc"] for r in auc_by(scores, ["place", "fold"]).collect()}
            aucs = [[found.get((place, i)) for i in range(folds)] for place in range(len(grid))]
            best = max(range(len(grid)), key=lambda i: (-1.0 if mean(aucs[i]) is None else mean(aucs[i]), -i))
            model = early.result() if early else classifier(label_col, *grid[best]).fit(data)
        return CrossValidated(
            model, mean(aucs[best]), aucs[best], *grid[best], tuple(mean(a) for a in aucs)
        )
    finally:
        data.unpersist()


def sentiment_pipeline(
    vocab: CountVectorizerModel,
    pos_model: LogisticRegressionModel,
    neg_model: LogisticRegressionModel,
) -> PipelineModel:
    """Vocabulary and both classifiers as one model with distinct output columns."""
    for target, m in (("positive", pos_model), ("negative", neg_model)):
        s = _SHORT[target]
        m.setFeaturesCol("features")
        m.setRawPredictionCol(f"_raw_{s}")
        m.setProbabilityCol(f"_prob_{s}")
        m.setPredictionCol(f"_pred_{s}")
    return PipelineModel([vocab, pos_model, neg_model])


def probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``p_pos`` and ``p_neg``, the class-1 probabilities of both classifiers.

    Rows whose terms are all unknown still get a score (the intercept alone).
    """
    scored = model.transform(df)
    extra = {"features", "_raw_pos", "_prob_pos", "_pred_pos", "_raw_neg", "_prob_neg", "_pred_neg"}
    keep = [c for c in scored.columns if c not in extra]
    return scored.select(
        *keep,
        vector_to_array(F.col("_prob_pos"))[1].alias("p_pos"),
        vector_to_array(F.col("_prob_neg"))[1].alias("p_neg"),
    )


def apply_thresholds(
    df: DataFrame, pos_threshold: float = POS_THRESHOLD, neg_threshold: float = NEG_THRESHOLD
) -> DataFrame:
    """Independent flags: ``pos = p_pos > 0.2`` and ``neg = p_neg > 0.25`` (strict)."""
    return df.withColumn("pos", (F.col("p_pos") > F.lit(pos_threshold)).cast("double")).withColumn(
        "neg", (F.col("p_neg") > F.lit(neg_threshold)).cast("double")
    )


def class_one_probability(
    df: DataFrame,
    vocab: CountVectorizerModel,
    lr: LogisticRegressionModel,
    positive_class: int = 1,
) -> DataFrame:
    """Add ``score``, one classifier's probability of ``positive_class``.

    With ``positive_class=0`` the score is the class-0 probability, and a
    ``label`` column, when present, is flipped to match; the AUC is the same
    either way, but each ROC point becomes (1 - tpr, 1 - fpr).
    """
    vec = vocab.transform(df)
    m = lr.copy()
    m.setFeaturesCol(vocab.getOutputCol())
    m.setRawPredictionCol("_raw").setProbabilityCol("_prob").setPredictionCol("_pred")
    out = m.transform(vec)
    keep = [
        (F.lit(1.0) - F.col(c)).alias(c) if (c == "label" and positive_class == 0) else F.col(c)
        for c in df.columns
    ]
    return out.select(*keep, vector_to_array(F.col("_prob"))[positive_class].alias("score"))


def coefficients(
    spark: SparkSession, target: str, vocab: CountVectorizerModel, lr: LogisticRegressionModel
) -> DataFrame:
    """(target, term, weight) per vocabulary term, plus the intercept with a NULL term."""
    weights = lr.coefficients.toArray().tolist()
    rows = [(target, t, float(w)) for t, w in zip(vocab.vocabulary, weights)]
    rows.append((target, None, float(lr.intercept)))
    return spark.createDataFrame(rows, "target string, term string, weight double")


def save_model(model: PipelineModel, path: str) -> None:
    """Save vocabulary and both classifiers together; fails if the path exists."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path)
