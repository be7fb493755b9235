"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language label. A word speaks through hashed
features (prefixes, suffixes, letter pairs and triples, and the word itself as
a lexicon entry), and learned transitions say how languages follow each other,
so a short foreign passage inside a text is told apart from a stray word. The
forward-backward algorithm gives each word's label probabilities; their mean
over the text is the document's language profile.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.llm.common import drawn_rows
from commentsense.llm.words import WordMemory, kept_in_worker, utf8_values

UNKNOWN = "und"
TRAINING_DOCUMENTS = 4000
TRAINING_WORDS = 48
# Texts of different documents are laid end to end in runs of this many words,
# so the transitions see changes of language.
RUN_WORDS = 12
FEATURES = 1 << 16
EPOCHS = 12
BATCH = 64
MAX_HASHES = 50_000
KNOWN_WORDS = 150_000
MAX_CELLS = 1 << 17
TEXTS_AT_ONCE = 1000


class _Hashes(dict):
    """Feature numbers of short letter groups, which most words share."""

    def __missing__(self, name: str) -> int:
        if len(self) > MAX_HASHES:
            self.clear()
        number = self[name] = crc32(name.encode()) % FEATURES
        return number


_hashes = _Hashes()


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word; none if it has no letter."""
    core = word.decode().lower()
    if not core.isalpha():
        core = "".join(filter(str.isalpha, core))
    if not core:
        return []
    framed = f"^{core}$"
    names = ["p" + core[:1], "p" + core[:2], "p" + core[:3], "s" + core[-1:], "s" + core[-2:], "s" + core[-3:]]
    names += [framed[i : i + 2] for i in range(len(framed) - 1)]
    names += [framed[i : i + 3] for i in range(len(framed) - 2)]
    return [crc32(b"w" + core.encode()) % FEATURES, *map(_hashes.__getitem__, names)]


def emissions(weights: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Label scores of each word; the last column tells whether it has letters."""
    features = [word_features(word) for word in words]
    sizes = np.array([len(f) for f in features])
    owner = np.repeat(np.arange(len(words)), sizes)
    flat = np.fromiter((i for f in features for i in f), np.int64, int(sizes.sum()))
    scores = np.stack([np.bincount(owner, weights[flat, k], len(words)) for k in range(weights.shape[1])], 1)
    return np.concatenate([scores / np.maximum(sizes, 1)[:, None] * 8, sizes[:, None] > 0], axis=1)


def _packed(weights: np.ndarray, words: list[bytes]) -> list[bytes]:
    """The emissions of each word as 32-bit floats in a row, small to remember."""
    out: list[bytes] = []
    for at in range(0, len(words), 10_000):
        rows = emissions(weights, words[at : at + 10_000]).astype(np.float32)
        out.extend(row.tobytes() for row in rows)
    return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray):
    """Label probabilities of every position, and summed pair probabilities.

    ``scores`` is (positions, sequences, labels), sequences ordered from long
    to short; positions past a sequence's end hold zeros in the result.
    """
    steps, n, k = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    factors = np.exp(moves)
    ahead = np.zeros_like(local)
    message = np.full((n, k), 1.0 / k)
    for t in range(steps):
        m = active[t]
        reached = (message[:m] @ factors if t else message[:m]) * local[t, :m]
        message = reached / reached.sum(axis=1, keepdims=True)
        ahead[t, :m] = message
    pairs = np.zeros((k, k))
    behind = np.ones((n, k))
    result = np.zeros_like(local)
    for t in range(steps - 1, -1, -1):
        m = active[t]
        if t + 1 < steps and active[t + 1]:
            later = active[t + 1]
            weighted = local[t + 1, :later] * behind[:later]
            joint = ahead[t, :later].T @ (weighted / ((ahead[t, :later] @ factors) * weighted).sum(1, keepdims=True))
            pairs += joint * factors
            back = weighted @ factors.T
            behind[:later] = back / back.sum(axis=1, keepdims=True)
        marginal = ahead[t, :m] * behind[:m]
        result[t, :m] = marginal / marginal.sum(axis=1, keepdims=True)
    return result, pairs


def fit(texts: list[list[bytes]], labels: list[int], n_labels: int, seed: int = 7):
    """Feature weights and transition scores learned from words with known labels."""
    rng = np.random.default_rng(seed)
    runs = [(w[i : i + RUN_WORDS], y) for w, y in zip(texts, labels) for i in range(0, len(w), RUN_WORDS)]
    # Keep most neighbouring runs together and shuffle the rest in between.
    order = np.arange(len(runs))
    moved = rng.random(len(runs)) < 0.3
    order[moved] = rng.permutation(order[moved])
    words = [word for i in order for word in runs[i][0]]
    truth = np.array([runs[i][1] for i in order for _ in runs[i][0]])
    steps = TRAINING_WORDS
    n = max(1, len(words) // steps)
    distinct, index = np.unique(np.array(words, dtype=object), return_inverse=True)
    features = [np.array(word_features(w), np.int64) for w in distinct]
    weights, moves = np.zeros((FEATURES, n_labels)), np.zeros((n_labels, n_labels))
    power, power_moves = np.full((FEATURES, n_labels), 1e-6), np.full((n_labels, n_labels), 1e-6)
    span = min(steps, len(words))
    cells = index[: n * span].reshape(n, span)
    known = truth[: n * span].reshape(n, span)
    for _ in range(EPOCHS):
        for at in range(0, n, BATCH):
            part, right = cells[at : at + BATCH].T, known[at : at + BATCH].T
            own = [features[i] for i in part.ravel()]
            sizes = np.array([len(f) for f in own])
            owner, flat = np.repeat(np.arange(len(own)), sizes), np.concatenate(own)
            share = (8 / np.maximum(sizes, 1))[owner]
            scores = np.stack([np.bincount(owner, weights[flat, k] * share, len(own)) for k in range(n_labels)], 1)
            guess, pairs = forward_backward(
                scores.reshape(*part.shape, n_labels), np.full(part.shape[1], span), moves
            )
            error = guess.reshape(-1, n_labels) - np.eye(n_labels)[right.ravel()]
            step = np.stack([np.bincount(flat, error[owner, k] * share, FEATURES) for k in range(n_labels)], 1)
            power += step**2
            weights -= 0.1 * step / np.sqrt(power)
            seen = np.zeros_like(pairs)
            np.add.at(seen, (right[:-1].ravel(), right[1:].ravel()), 1)
            power_moves += (pairs - seen) ** 2
            moves -= 0.1 * (pairs - seen) / np.sqrt(power_moves)
    return weights.astype(np.float32), moves


def profiles(rows: list[np.ndarray], moves: np.ndarray) -> np.ndarray:
    """Mean label probabilities over the lettered words of each text; zeros without any.

    The last column is the mean probability of each word's likeliest label.
    """
    k = len(moves)
    out = np.zeros((len(rows), k + 1))
    lengths = np.array([len(r) for r in rows])
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        longest = lengths[order[0]]
        n = int(np.searchsorted(-lengths[order], -(longest // 2), side="left"))
        n = max(1, min(n, MAX_CELLS // longest))
        group, order = order[:n], order[n:]
        cells = np.zeros((longest, n, k + 1))
        for column, i in enumerate(group):
            cells[: lengths[i], column] = rows[i]
        marginal, _ = forward_backward(cells[:, :, :k], lengths[group], moves)
        lettered = cells[:, :, k]
        n_lettered = np.maximum(lettered.sum(0), 1)
        out[group, :k] = (marginal * lettered[:, :, None]).sum(0) / n_lettered[:, None]
        out[group, k] = (marginal.max(2) * lettered).sum(0) / n_lettered
    return out


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = TRAINING_DOCUMENTS,
    key: str = "doc_id",
) -> dict:
    """Fit the model on texts with a known language; nulls are ignored.

    At most ``max_documents`` texts are drawn by a hash of their key, and
    the first ``TRAINING_WORDS`` words after a hashed start of each are learned from.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    sample = drawn_rows(known, "key", known.count(), max_documents).select("text", "lang", "_draw")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = []
            for value in utf8_values(batch.column(0)):
                words = value.split()
                start = crc32(value) % max(1, len(words) - TRAINING_WORDS + 1)
                passages.append(b" ".join(words[start : start + TRAINING_WORDS]).decode())
            columns = [pa.array(passages, pa.string()), batch.column(1), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["text", "lang", "_draw"])

    drawn = sample.mapInArrow(cut, "text string, lang string, _draw long")
    table = drawn.orderBy("_draw", "text", "lang").limit(max_documents).toArrow()
    labels = sorted(set(table["lang"].to_pylist()))
    if not labels:
        return {"labels": []}
    texts = [t.encode().split() for t in table["text"].to_pylist()]
    weights, moves = fit(texts, [labels.index(y) for y in table["lang"].to_pylist()], len(labels))
    return {"labels": labels, "weights": weights, "moves": moves}


def identify(docs: DataFrame, trained: dict, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct ``out`` with ``lang``, ``score`` and ``certainty`` (0 to 1) of each whole text.

    ``score`` is the share of words in that language; ``certainty`` is how sure
    the labels of the words are, whatever languages they name. Texts that are
    null or have no letters are ``und`` with zeros, as is every text if nothing
    was learned. A column already named ``out`` is replaced; all others stay.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(trained), uuid.uuid4().hex

    @F.arrow_udf("lang string, score double, certainty double")
    def identified(texts: pa.Array) -> pa.Array:
        model = shared.value
        labels = model["labels"]
        langs, scores, sure = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        if labels:
            memory = kept_in_worker(
                name, lambda: WordMemory(lambda words: _packed(model["weights"], words), KNOWN_WORDS)
            )
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                split = [value.split() for value in utf8_values(texts[at : at + TEXTS_AT_ONCE])]
                known = memory.learn(split)
                flat = [b"".join(map(known.__getitem__, words)) for words in split]
                rows = [np.frombuffer(row, np.float32).reshape(-1, len(labels) + 1) for row in flat]
                for i, profile in enumerate(profiles(rows, model["moves"]), at):
                    if profile.any():
                        best = int(profile[:-1].argmax())
                        langs[i], scores[i] = labels[best], min(1.0, float(profile[best]))
                        sure[i] = min(1.0, float(profile[-1]))
        columns = [pa.array(langs), pa.array(scores), pa.array(sure)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "certainty"])

    return docs.withColumn(out, identified(F.col(text)))
