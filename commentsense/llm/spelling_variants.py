"""Group words that differ by one letter under their most frequent spelling.

Two words are near if one inserted, deleted or replaced code point turns one
into the other, that is if their common prefix and suffix together reach the
longer length minus one. Words are dealt to groups that agree everywhere but in
a short window of letters, so near words always meet and a group stays small.
Within a group, dense tiles compare blocks of words as padded matrices of code
points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.llm.common import stored
from commentsense.llm.words import text_blocks, utf8_values

MIN_LETTERS = 5
MIN_COUNT = 3
# Lower-cased letters of words: a-z and the accented Latin letters.
LETTERS = re.compile("[a-zÀ-ÿ]+")
WINDOW = 2
MAX_WINDOWS = 32
TILE = 64


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in whole texts and how often each occurs; only A-Z are lower-cased.

    Null and empty texts have no words. Words shorter than ``min_letters`` or
    rarer than ``min_count`` are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for value in utf8_values(batch.column(0)):
                for block in text_blocks(value):
                    counts.update(LETTERS.findall(block.lower().decode()))
            kept = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
            words, numbers = zip(*kept) if kept else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    partial = docs.select(text).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _grouped(words: DataFrame) -> DataFrame:
    """Each word once per window in which a near word may differ.

    A group is made for words of one length and those one letter shorter. It
    holds words with the same letters before and after the window. Windows are two
    letters wide; words of over 64 letters have 32 wider ones.
    """
    # ``longer`` is the larger length of the pairs in a group.
    lengths = words.select("word", "n", F.explode(F.expr("array(length(word), length(word) + 1)")).alias("longer"))
    wide = lengths.withColumn("width", F.greatest(F.lit(WINDOW), F.ceil(F.col("longer") / MAX_WINDOWS).cast("int")))
    starts = F.expr("sequence(0, longer - 1, width)")
    placed = wide.select("*", F.explode(starts).alias("start")).withColumn("until", F.col("start") + F.col("width"))
    before = F.expr("substring(word, 1, start)")
    after = F.expr("substring(word, until + 1 - (longer - length(word)), longer)")
    return placed.select(
        F.xxhash64("longer", "start", before, after).alias("key"),
        (F.length("word") == F.col("longer")).alias("full"),
        "start",
        "until",
        "word",
        "n",
    )


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.int32)
    for column in range(min(a.shape[1], b.shape[1])):
        same &= (a[:, None, column] == b[None, :, column]) & (a[:, None, column] != 0)
        if not same.any():
            break
        total += same
    return total


def near_in_tile(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which words of two blocks are near, and the length of their common prefix."""
    prefix = _common(_matrix(a), _matrix(b))
    suffix = _common(_matrix([w[::-1] for w in a]), _matrix([w[::-1] for w in b]))
    sizes_a, sizes_b = np.array([len(w) for w in a])[:, None], np.array([len(w) for w in b])[None, :]
    longer = np.maximum(sizes_a, sizes_b)
    near = (prefix + suffix >= longer - 1) & (prefix < longer) & (np.abs(sizes_a - sizes_b) <= 1)
    return near, prefix


def _pairs(table: pa.Table) -> pa.RecordBatch:
    """Near words within the groups of a table that is sorted by key, each pair in both directions."""
    key, full, start, until, n = (table[name].to_numpy() for name in ("key", "full", "start", "until", "n"))
    words = table["word"].to_pylist()
    left, right = [], []
    for at in range(0, len(key), TILE):
        rows = slice(at, at + TILE)
        last = np.searchsorted(key, key[rows][-1], side="right")
        for other in range(at, last, TILE):
            columns = slice(other, min(other + TILE, last))
            near, prefix = near_in_tile(words[rows], words[columns])
            near &= key[rows, None] == key[None, columns]
            # Two shorter words have a group of their own.
            near &= full[rows, None] | full[None, columns]
            # A pair may meet in several windows; it counts where its first difference lies.
            near &= (start[rows, None] <= prefix) & (prefix < until[rows, None])
            i, j = np.nonzero(np.triu(near) if other == at else near)
            left.append(i + at)
            right.append(j + other)
    i, j = (np.concatenate(side) if side else np.array([], np.int64) for side in (left, right))
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    word = table["word"].combine_chunks()
    return pa.RecordBatch.from_arrays([word.take(pa.array(i)), word.take(pa.array(j)), pa.array(n[j])], ["word", "near", "near_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; groups stand together and may span batches."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        key = table["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1], side="left"))
        rest = table.slice(cut)
        yield _pairs(_shared(table.slice(0, cut)))
    if rest is not None:
        yield _pairs(_shared(rest))


def _shared(table: pa.Table) -> pa.Table:
    """Only groups of two words or more."""
    key = table["key"].to_numpy()
    same = key[1:] == key[:-1]
    return table.filter(pa.array(np.append(same, False) | np.insert(same, 0, False))) if len(key) else table


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two near words of a table of distinct words, in both directions."""
    sorted_groups = _grouped(words).repartition("key").sortWithinPartitions("key")
    return sorted_groups.mapInArrow(_near_words, "word string, near string, near_n long")


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; each round doubles the steps taken."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(ahead, "root", "left"), "roots")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word with its more frequent near spelling and the end of that chain.

    ``words`` has distinct, non-null words and their counts ``n``; other columns
    are ignored. ``form`` is the near word of the largest count (the first in
    code-point order of equal ones) if that is at least twice the word's own,
    else null; ``form_n`` is its count, ``n_near`` the number of near words.
    ``root`` is reached by following forms to the last, and is the word itself
    if it has no form.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    has_form = -F.col("best.less") >= 2 * F.col("n")
    table = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(table.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
