"""SimHash near-duplicates through an inverted index on byte positions.

Two 64-bit fingerprints that differ in at most ``r`` bits have at least
``8 - r`` equal bytes at equal positions. The index lists every fingerprint under
each set of one entry (position, byte) fewer than that, since lists of single
entries would each hold a large share of all fingerprints. For each pair that
meets in a list, the equal bytes are tallied; pairs that reach the guaranteed
count are verified bit by bit.

Equal fingerprints are merged before indexing, and a list returns links that
join up its groups instead of all pairs, so a large group of copies costs no
more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentsense.llm.common import stored
from commentsense.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Lists up to this length compare all members at once, longer ones group by group.
SHORT_LIST = 32
SEARCH_BLOCK = 1 << 22


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes.

    Shingles are runs of ``size`` words with A-Z lower-cased, repeats included;
    a shorter text is one shingle, and a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - size + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:count].tolist()
    stops = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > count, bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def fingerprints(
    docs: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf(T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [simhash(value.as_py(), size) for value in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn(out, fingerprint(F.col(text)))


def _masks(distance: int) -> list[int]:
    """One mask per set of byte positions under which fingerprints are listed."""
    sets = combinations(range(8), max(1, 7 - distance))
    masks = [sum(0xFF << (8 * p) for p in positions) for positions in sets]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def shared_bytes(differing: np.ndarray) -> np.ndarray:
    """Number of equal bytes of each pair, from the exclusive or of its two values."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    # Every byte that is not zero gets its highest bit set.
    return 8 - np.bitwise_count((((differing & low) + low) | differing) & ~low)


def near_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Whether values share the guaranteed number of bytes and differ in ``distance`` bits at most."""
    differing = a ^ b
    near = shared_bytes(differing) >= 8 - distance
    near[near] = np.bitwise_count(differing[near]) <= distance
    return near


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs within ``distance`` bits that join up each group of near values."""
    links, left = [], np.arange(len(values))
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            found = []
            step = max(1, SEARCH_BLOCK // len(left))
            for at in range(0, len(front), step):
                some = front[at : at + step]
                near = near_pairs(values[some][:, None], values[left][None, :], distance)
                hit = near.any(axis=0)
                links.extend(zip(some[near[:, hit].argmax(axis=0)].tolist(), left[hit].tolist()))
                found.append(left[hit])
                left = left[~hit]
                if not len(left):
                    break
            front = np.concatenate(found)
    return links


def _listed_links(
    keys: np.ndarray, values: np.ndarray, nodes: np.ndarray, distance: int
) -> np.ndarray:
    """Links between the members of each index list; rows of a list stand together."""
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    sizes = np.diff(np.append(starts, len(keys)))
    list_of = np.repeat(np.arange(len(starts)), sizes)
    short = sizes[list_of] <= SHORT_LIST
    links = []
    for gap in range(1, min(int(sizes.max()), SHORT_LIST)):
        at = np.flatnonzero((list_of[gap:] == list_of[:-gap]) & short[gap:])
        at = at[near_pairs(values[at], values[at + gap], distance)]
        links.append(np.stack([nodes[at], nodes[at + gap]], axis=1))
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        pairs = np.array(spanning_links(values[start : start + size], distance), np.int64).reshape(-1, 2)
        links.append(nodes[start + pairs])
    return np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), np.int64)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct ``fingerprint`` values and a ``node`` for each.
    """
    shapes = F.posexplode(F.array(*map(F.lit, _masks(distance)))).alias("shape", "mask")
    key = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    listed = prints.select("fingerprint", "node", shapes).select("fingerprint", "node", "shape", key)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            held = np.concatenate([held, np.stack(columns, axis=1)])
            # The last list may go on in the next batch.
            same = (held[:, 2:] == held[-1, 2:]).all(axis=1)
            whole = int(same.argmax())
            if whole:
                yield _as_links(held[:whole], distance)
                held = held[whole:]
        if len(held):
            yield _as_links(held, distance)

    ordered = listed.repartition("shape", "key").sortWithinPartitions("shape", "key")
    return ordered.mapInArrow(linked, "a long, b long")


def _as_links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    values, nodes = rows[:, 0].copy().view(np.uint64), rows[:, 1].copy()
    links = _listed_links(rows[:, 2:], values, nodes, distance)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Rows (key, fingerprint, component_id) for every document.

    ``component_id`` is the smallest key that is reachable over fingerprints at
    most ``distance`` bits apart, the document's own included. Null and empty
    texts have fingerprint zero and are linked like any other. Keys are
    integers and unique; only key and text are used, so other columns cannot
    clash.
    """
    rows = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    prints = stored(fingerprints(rows, size=size).select("node", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("node").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, distance))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    # Two plain tables: Spark can split the partition of a large group of copies.
    named = stored(named, "named-fingerprints")
    return prints.join(named, "fingerprint").select(F.col("node").alias(key), "fingerprint", "component_id")
