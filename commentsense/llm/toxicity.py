"""Toxicity from two class-conditional Kneser-Ney models.

One model is trained on toxic and one on ordinary documents. Both predict a
word letter by letter (UTF-8 bytes, up to five before the next), so a rare or
new form of a known expression still looks like it. Only the longest contexts
are counted per class; both back off to the same shorter-context Kneser-Ney
distribution, built from the pooled counts, so what neither class can tell apart
cancels out of the comparison.

The log-likelihoods are compared per passage of ``PASSAGE_WORDS`` words and
divided by its number of letters, so a long expression counts no more than a
short one. A document takes the ratio of its most toxic passage, so length does
not dilute an insult. Labelled documents that the models have not
seen turn ratios into probabilities.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentsense.llm.words import WordMemory, kept_in_worker, utf8_values

TRAINING_DOCUMENTS = 8000
CALIBRATION_SHARE = 5
PASSAGE_WORDS = 2

ORDER = 6
DISCOUNT = 0.75
_START, _END = b"\x01" * (ORDER - 1), b"\x02"


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed byte n-grams of the words and, for each, the index of its word."""
    data = np.frombuffer(b"".join(_START + w + _END for w in words), np.uint8).astype(np.int64)
    codes = data.copy()
    for back in range(1, ORDER):
        codes[back:] |= data[:-back] << (8 * back)
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes + ORDER - 1)
    at = np.arange(len(owner)) + (ORDER - 1) * (owner + 1)
    assert not len(at) or at[-1] == ends[-1] - 1
    return codes[at], owner


def _tail(codes: np.ndarray, order: int) -> np.ndarray:
    return codes & ((1 << (8 * order)) - 1)


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def _by_context(codes: np.ndarray, counts: np.ndarray):
    """Sorted contexts with their total and number of continuations."""
    contexts, index = np.unique(codes >> 8, return_inverse=True)
    return contexts, np.bincount(index, counts), np.bincount(index, counts > 0), index


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney probability, from continuation counts, of each pooled n-gram's last ``order`` bytes."""
    if not order:
        return np.full(len(grams), 1 / 256)
    longer = np.unique(_tail(grams, order + 1))
    codes, counts = np.unique(_tail(longer, order), return_counts=True)
    _, total, kinds, index = _by_context(codes, counts)
    lower = _shared(grams, order - 1)
    at, _ = _find(codes, _tail(grams, order))
    own = index[at]
    return (counts[at] - DISCOUNT + DISCOUNT * kinds[own] * lower) / total[own]


def fit(words: list[bytes], toxic: np.ndarray, ordinary: np.ndarray) -> dict[str, np.ndarray]:
    """Log-ratio tables from how often each word occurs in toxic and in ordinary documents."""
    codes, owner = ngrams(words)
    grams, index = np.unique(codes, return_inverse=True)
    lower = _shared(grams, ORDER - 1)
    logs, rests = [], []
    for counts in (toxic, ordinary):
        own = np.bincount(index, counts[owner])
        contexts, total, kinds, context = _by_context(grams, own)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen = np.maximum(own - DISCOUNT, 0) / np.maximum(total[context], 1)
        logs.append(np.log(seen + rest[context] * lower))
        rests.append(np.log(rest))
    return {
        "grams": grams,
        "ratios": (logs[0] - logs[1]).astype(np.float32),
        "contexts": contexts,
        "rests": (rests[0] - rests[1]).astype(np.float32),
    }


def word_ratios(model: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Toxic minus ordinary log-likelihood of each word."""
    if not words:
        return np.zeros(0)
    codes, owner = ngrams(words)
    at, known = _find(model["grams"], codes)
    above, seen = _find(model["contexts"], codes >> 8)
    values = np.where(known, model["ratios"][at], np.where(seen, model["rests"][above], 0))
    return np.bincount(owner, values, len(words))


def passage_ratio(ratios: np.ndarray, letters: np.ndarray, size: int = PASSAGE_WORDS) -> float:
    """Highest ratio per letter of ``size`` words in a row (of all, if fewer); 0 for no words.

    ``ratios`` and ``letters`` have one entry per word.
    """
    size = min(size, len(ratios))
    if not size:
        return 0.0
    sums, lengths = (np.concatenate(([0.0], np.cumsum(x))) for x in (ratios, letters))
    return float(((sums[size:] - sums[:-size]) / (lengths[size:] - lengths[:-size])).max())


def calibrate(ratios: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve from ratio to probability.

    Targets are pulled in a little (Platt), so classes that the ratio splits
    without error still give finite values.
    Without an example of either class the curve turns at the highest ratio seen.
    """
    n1 = int(labels.sum())
    n0 = len(labels) - n1
    if not n0 or not n1:
        return 1.0, -float(ratios.max(initial=0.0)) - 1.0
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    middle, spread = ratios.mean(), max(float(ratios.std()), 1e-6)
    x = np.stack([(ratios - middle) / spread, np.ones(len(ratios))], axis=1)

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return float((np.logaddexp(0, z) - target * z).mean())

    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        bend = (x * (p * (1 - p) / len(p))[:, None]).T @ x + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - target) / len(p))
        while np.abs(step).max() > 1e-6 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    slope = max(float(weights[0]), 0.0) / spread
    return slope, float(weights[1]) - slope * middle


def _ratio_column(docs: DataFrame, text: str, model: dict[str, np.ndarray]):
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf(T.DoubleType())
    def ratio(texts: pa.Array) -> pa.Array:
        memory = kept_in_worker(
            name, lambda: WordMemory(lambda words: word_ratios(shared.value, words).tolist())
        )
        out = []
        for at in range(0, len(texts), 500):
            split = [value.lower().split() for value in utf8_values(texts[at : at + 500])]
            known = memory.learn(split)
            for words in split:
                ratios = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                # The end of a word is predicted like a letter.
                letters = np.fromiter(map(len, words), np.float64, len(words)) + 1
                out.append(passage_ratio(ratios, letters))
        return pa.array(out, pa.float64())

    return ratio(F.col(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = TRAINING_DOCUMENTS,
) -> dict:
    """Fit both language models and the probability curve on labelled documents.

    About ``max_documents`` labelled documents are drawn by a hash of their
    key; four fifths train the models, the rest the curve. Null labels are
    ignored. If a class has no example, the model gives the share of toxic
    labels to every text.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    n, toxic = known.agg(F.count("_label"), F.sum("_label")).first()
    if not n:
        return {"slope": 0.0, "offset": -30.0}
    draw = F.pmod(F.xxhash64("_key"), F.lit(1 << 30))
    share = min(1.0, max_documents / n)
    # At most about max_documents narrow rows, so every executor can hold them.
    drawn = F.broadcast(known.where(draw < int(share * (1 << 30))))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(drawn, "_key")
    tested = F.pmod(F.crc32(F.col("_key").cast("string").cast("binary")), F.lit(7 * CALIBRATION_SHARE)) < 7

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for value, own in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist()):
                counts[own].update(value.lower().split())
        words = list(counts[0] | counts[1])
        columns = [pa.array(words, pa.binary())]
        columns += [pa.array([c[w] for w in words], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays(columns, ["word", "ordinary", "toxic"])

    counted = rows.where(~tested).select("_text", "_label").mapInArrow(count, "word binary, ordinary long, toxic long")
    table = counted.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    ordinary, insults = (table[c].to_numpy().astype(np.float64) for c in ("ordinary", "toxic"))
    if not ordinary.sum() or not insults.sum():
        return {"slope": 0.0, "offset": float(np.log((toxic + 0.5) / (n - toxic + 0.5)))}
    model = fit(table["word"].to_pylist(), insults, ordinary)
    seen = rows.where(tested).select("_label", _ratio_column(rows, "_text", model).alias("ratio")).toPandas()
    slope, offset = calibrate(seen["ratio"].to_numpy(), seen["_label"].to_numpy())
    return {"slope": slope, "offset": offset, "model": model}


def score(docs: DataFrame, trained: dict, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic.

    Null and empty texts hold no evidence and get the curve's value for it. A
    column already named ``out`` is replaced; all others stay.
    """
    slope, offset = trained["slope"], trained["offset"]
    ratio = _ratio_column(docs, text, trained["model"]) if "model" in trained else F.lit(0.0)
    return docs.withColumn(out, 1 / (1 + F.exp(-(F.lit(slope) * ratio + F.lit(offset)))))
