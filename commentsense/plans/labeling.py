"""Which comments the crowd should label next."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentsense.operators.filters import QUOTE_PREFIX, SARCASM_MARKER
from commentsense.plans import model as M
from commentsense.plans.corpus import with_terms
from commentsense.session import stored

REMOVED_BODIES = ("[deleted]", "[removed]")


def weighted_draw(df: DataFrame, weight: str, key: str, count: int, seed: int) -> DataFrame:
    """Draw ``count`` rows one after another, each time in proportion to the remaining weights.

    Adds ``draw``, from 1. Every row runs for a time that is exponential in its
    weight, by a hash of its key and the seed, and the first to finish are drawn:
    the same as drawing in turn, without any row knowing the others. Rows of
    weight 0 come last. ``count`` rows are put in order by one task.
    """
    # 52 bits and a half: above 0 and below 1.
    chance = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    finish = F.when(F.col(weight) > 0, -F.ln(chance) / F.col(weight)).otherwise(float("inf"))
    timed = df.withColumns({"_finish": finish, "_tie": chance})
    first = timed.orderBy("_finish", "_tie", key).limit(count)
    order = Window.orderBy("_finish", "_tie", key)
    return first.withColumn("draw", F.row_number().over(order)).drop("_finish", "_tie")


def choose_comments_to_label(
    comments: DataFrame, labels: DataFrame, model: PipelineModel, count: int = 500, seed: int = 42
) -> DataFrame:
    """Draw comments without a label, those the classifiers are least sure about more often.

    Each id stands once, by its latest version. Comments that would not be scored, or
    whose text is gone, are not asked about. Columns: draw, id, body, p_pos, p_neg.
    Bodies are only fetched for the comments drawn.
    """
    body = F.col("body")
    usable = ~body.startswith(QUOTE_PREFIX) & ~body.contains(SARCASM_MARKER) & ~body.isin(*REMOVED_BODIES)
    usable = F.coalesce(usable, F.lit(False))
    versions = comments.select("id", "retrieved_on", usable.alias("usable"), F.when(usable, body).alias("body"))
    scored = M.probabilities(with_terms(versions).drop("body"), model)
    version = F.struct("retrieved_on", "usable", "p_pos", "p_neg")
    latest = scored.groupBy("id").agg(F.max_by(version, "retrieved_on").alias("v")).select("id", "v.*").where("usable")
    open_ids = latest.join(labels.select(F.col("input_id").alias("id")), "id", "left_anti")
    unsure = F.col("p_pos") * (1 - F.col("p_pos")) + F.col("p_neg") * (1 - F.col("p_neg"))
    drawn = stored(weighted_draw(open_ids.withColumn("unsure", unsure), "unsure", "id", count, seed), "drawn")
    texts = comments.select("id", "retrieved_on", "body").join(drawn.select("id", "retrieved_on"), ["id", "retrieved_on"], "left_semi")
    bodies = texts.groupBy("id").agg(F.any_value("body").alias("body"))
    return drawn.join(bodies, "id").select("draw", "id", "body", "p_pos", "p_neg")
