"""How deep in a discussion comments stand, by pointer doubling over parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.operators.reports import rate
from commentsense.session import stored

COMMENT_PREFIX = "t1_"


def reply_depths(comments: DataFrame) -> DataFrame:
    """(id, depth) of distinct comments with their ``parent_id``.

    A comment that does not answer another one has depth 0, a reply one more than
    its parent. The depth is NULL if the chain of parents ends at an absent
    comment or runs in a circle.

    Every open comment points to an ancestor. In each round it takes over the
    pointer of that ancestor and so sees twice as far: a chain of a thousand
    replies takes ten rounds. A round that settles no comment leaves only circles.
    """
    is_reply = F.coalesce(F.col("parent_id").startswith(COMMENT_PREFIX), F.lit(False))
    above = F.when(is_reply, F.substring("parent_id", len(COMMENT_PREFIX) + 1, 1 << 30))
    # An open row has an ancestor ``up`` that is ``depth`` steps away.
    state = stored(comments.select("id", above.alias("up"), is_reply.cast("int").alias("depth")), "replies")
    open_rows = state.where("up IS NOT NULL").count()
    while open_rows:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        waiting = state.where("up IS NOT NULL").join(ahead, "up", "left")
        # Without the ancestor, or without its depth, there is none to add to.
        moved = waiting.select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = stored(state.where("up IS NULL").unionByName(moved), "replies")
        left = state.where("up IS NOT NULL").count()
        if left == open_rows:
            break
        open_rows = left
    return state.select("id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def sentiment_by_reply_depth(comments: DataFrame) -> DataFrame:
    """Rates per depth, from direct answers to the thread downwards.

    ``comments`` has id, parent_id, retrieved_on, ``kept`` (it is counted) and the
    flags. Each id stands once, by its latest version; comments that are not
    counted still hold their place in a chain.
    """
    version = F.struct("parent_id", "kept", "pos", "neg")
    latest = stored(comments.groupBy("id").agg(F.max_by(version, "retrieved_on").alias("v")).select("id", "v.*"), "latest")
    rows = latest.where("kept").select("id", "pos", "neg").join(reply_depths(latest), "id")
    return rows.groupBy("depth").agg(F.count(F.lit(1)).alias("comments"), rate("pos").alias("Positive"), rate("neg").alias("Negative"))
