"""Document quality learned from overlapping heuristics instead of labels.

Several rough rules each vote good, bad or nothing on a document.
Expectation-maximisation over the counts of all vote patterns estimates how
often each rule is right, and from that the probability that a document is
good given its votes. These posteriors then train a linear scorer on hashed
words and letter shapes, which also judges documents on which no rule votes.
"""

from __future__ import annotations

import uuid
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentsense.llm.common import drawn_rows
from commentsense.llm.words import WordMemory, kept_in_worker, utf8_values

TRAINING_DOCUMENTS = 6000
TRAINING_WORDS = 400
FEATURES = 1 << 15
EM_STEPS = 200
EPOCHS = 30

_WORD = "[^ \\t-\\r]+"


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def heuristic_votes(text: str = "text") -> dict[str, Column]:
    """The labellers: 1 for good, -1 for bad, 0 for no opinion; null texts count as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    words, length = F.regexp_count(value, F.lit(_WORD)), F.length(value)
    share = lambda pattern: _share(F.regexp_count(value, F.lit(pattern)), words)
    symbols, capitals = share("[#*$%&|<>]"), _share(F.regexp_count(value, F.lit("\\p{Lu}")), length)
    ends, marks = share("[.?!](?=\\s|$)"), share("!")
    lines = F.split(value, "\n")
    repeated = _share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines))
    word_length = _share(length, words)
    letters = _share(F.regexp_count(value, F.lit("\\p{L}")), F.regexp_count(value, F.lit("[^ \\t-\\r]")))
    plain = share("(?<![^\\s])\\p{L}+[.,;:]?(?=\\s|$)")
    return {
        "letters": _vote(letters > 0.93, letters < 0.85),
        "plain_words": _vote(plain > 0.85, plain < 0.55),
        "symbols": _vote(symbols < 0.02, symbols > 0.2),
        "capitals": _vote(capitals < 0.1, capitals > 0.3),
        "sentences": _vote((ends > 0.02) & (ends < 0.4), (ends < 0.005) | (ends > 0.6)),
        "exclamation": _vote(F.lit(False), marks > 0.2),
        "repetition": _vote((repeated == 0) & (words > 50), repeated > 0.2),
        "size": _vote(words > 100, words < 3),
        "word_length": _vote((word_length > 4) & (word_length < 9), (word_length < 3) | (word_length > 15)),
    }


def fit_labellers(patterns: np.ndarray, counts: np.ndarray) -> dict:
    """Accuracies of the labellers and the posterior of each vote pattern, by EM.

    ``patterns`` holds a row of votes per pattern. A labeller's vote depends
    only on whether the document is good. Most rules are assumed better than a
    coin toss at the start, which settles which side is "good".
    """
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    posterior = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float) - 1))
    for _ in range(EM_STEPS):
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        # Smoothed: no rule is taken as infallible.
        seen = np.einsum("cp,pjv->cjv", weight, votes) + 1
        chance = seen / seen.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.einsum("pjv,cjv->pc", votes, np.log(chance)) + np.log(prior)
        posterior = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    right = prior[1] * chance[1, :, 2] + prior[0] * chance[0, :, 0]
    voted = (prior[:, None] * (chance[:, :, 0] + chance[:, :, 2])).sum(axis=0)
    return {"posterior": posterior, "accuracy": right / voted}


def word_features(word: bytes) -> bytes:
    """Hashed features of a word, as 32-bit integers: itself, its ending and the shape of its characters."""
    text = word.decode()
    kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in text[:24]]
    shape = "".join(c for i, c in enumerate(kinds) if not i or c != kinds[i - 1])
    names = ("w" + text.lower(), "s" + shape, "e" + text[-2:])
    return pack("<3I", *(crc32(name.encode()) % FEATURES for name in names))


def text_features(words: list[bytes], known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their weights, which have unit length."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    numbers, counts = np.unique(np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4"), return_counts=True)
    values = np.log1p(counts)
    return numbers, values / np.sqrt((values**2).sum())


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray) -> np.ndarray:
    """Logistic weights (the last one is the offset) for targets from 0 to 1."""
    weights, power = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    sizes = np.array([len(numbers) for numbers, _ in rows], np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    numbers = np.concatenate([n for n, _ in rows] + [np.zeros(0, np.int64)])
    values = np.concatenate([v for _, v in rows] + [np.zeros(0)])
    for _ in range(EPOCHS):
        z = np.bincount(owner, weights[numbers] * values, len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-z)) - targets
        step = np.append(np.bincount(numbers, error[owner] * values, FEATURES), error.sum())
        step[:-1] += 0.01 * weights[:-1]
        power += step**2
        weights -= 0.5 * step / np.sqrt(power)
    return weights


def train(
    docs: DataFrame, text: str = "text", max_documents: int = TRAINING_DOCUMENTS, key: str = "doc_id"
) -> dict:
    """Fit labeller accuracies on all documents and the scorer on a sample.

    At most ``max_documents`` texts, drawn by a hash of their key, train the
    scorer on up to ``TRAINING_WORDS`` words from their middle. Null texts have
    nothing to learn from and are not drawn.
    """
    votes = heuristic_votes(text)
    names = list(votes)
    # At most three votes to the power of the number of labellers.
    voted = docs.select(*[c.alias(n) for n, c in votes.items()], F.col(text).isNotNull().cast("int").alias("_filled"))
    sums = F.count(F.lit(1)).alias("count"), F.sum("_filled").alias("filled")
    counted = voted.groupBy(*names).agg(*sums).orderBy(*names).toPandas()
    patterns, counts = counted[names].to_numpy(), counted["count"].to_numpy().astype(float)
    if not len(patterns):
        return {"weights": np.zeros(FEATURES + 1), "accuracy": {}}
    labellers = fit_labellers(patterns, counts)
    sample = drawn_rows(docs.where(F.col(text).isNotNull()), key, int(counted["filled"].sum()), max_documents)
    words = F.split(text, "[ \\t-\\r]+")
    start = F.greatest(F.lit(1), ((F.size(words) - TRAINING_WORDS) / 2).cast("int"))
    middle = F.array_join(F.slice(words, start, F.lit(TRAINING_WORDS)), " ").alias("_middle")
    learned = sample.select("_draw", middle, *[c.alias(n) for n, c in votes.items()])
    drawn = learned.orderBy("_draw").limit(max_documents).toPandas()
    posterior = dict(zip(map(tuple, patterns.tolist()), labellers["posterior"]))
    targets = np.array([posterior[tuple(row)] for row in drawn[names].to_numpy().tolist()])
    split = [value.encode().split() for value in drawn["_middle"]]
    known = WordMemory(lambda new: [word_features(w) for w in new]).learn(split)
    weights = fit_scorer([text_features(words, known) for words in split], targets)
    return {"weights": weights, "accuracy": dict(zip(names, labellers["accuracy"].tolist()))}


def score(docs: DataFrame, trained: dict, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the probability that each whole text is good.

    Null and empty texts have no features and get 0. A column already named
    ``out`` is replaced; all others stay.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(trained["weights"]), uuid.uuid4().hex

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        memory = kept_in_worker(name, lambda: WordMemory(lambda new: [word_features(w) for w in new], 400_000))
        weights, out = shared.value, []
        for at in range(0, len(texts), 500):
            split = [value.split() for value in utf8_values(texts[at : at + 500])]
            known = memory.learn(split)
            for words in split:
                numbers, values = text_features(words, known)
                z = float(weights[numbers] @ values + weights[-1])
                out.append(1 / (1 + np.exp(-z)) if words else 0.0)
        return pa.array(out, pa.float64())

    return docs.withColumn(out, scored(F.col(text)))
