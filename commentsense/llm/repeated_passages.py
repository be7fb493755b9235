"""Find and remove passages that occur more than once, exact to the byte.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
anywhere else. The search works on suffixes, but only around passages that can
repeat at all:

1. Each window of ``LENGTH`` bytes is represented by its anchor, the substring
   of ``ANCHOR`` bytes with the smallest hash in it. Equal windows have equal
   anchors, so a window whose anchor occurs once is unique. Neighbouring
   windows with the same anchor form a region.
2. If all regions of an anchor are equal, every window in them repeats.
3. The distinct regions of the other anchors are gathered by a longer shared
   core. Shards of them get a Burrows-Wheeler transform each, and the
   transforms are merged by refining their interleave: each pass moves all
   suffixes a few symbols to the left, until they are in order of a whole
   window. No suffix of a shard is sorted again. The passes also split the
   order wherever common prefixes end; what is left together after the last
   pass is an interval of repeated windows.
4. A core with more regions than one merge takes is not gathered: each window
   around it is hashed and counted on its own, so no task needs them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentsense.llm.common import stored
from commentsense.llm.words import utf8_values

LENGTH = 200
ANCHOR = 100
CORE = 150
# Symbols per refinement pass; divides the symbols of a window whose core is one symbol.
STEP = 3
DEPTH = LENGTH - CORE + 1
SEGMENT = 1 << 18
MERGED_REGIONS = 3000

_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = np.uint64((1 << 20) - 1)


def _powers(base: int) -> np.ndarray:
    powers = np.full(SEGMENT + LENGTH + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _hashes(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of substrings, from running sums of weighted bytes."""
    return _mix((sums[starts + sizes] - sums[starts]) * _DOWN[starts] + np.asarray(sizes).astype(np.uint64))


def regions(text: bytes) -> np.ndarray:
    """Rows (anchor hash, region hash, first window start, number of starts, anchor place).

    Together the regions hold every window start of the text once; the place
    is that of the anchor after the first start.
    """
    found = []
    reach = LENGTH - ANCHOR + 1
    for base in range(0, len(text) - LENGTH + 1, SEGMENT):
        data = np.frombuffer(text[base : base + SEGMENT + LENGTH - 1], np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
        places = np.arange(len(data) - ANCHOR + 1)
        hashes = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[: len(places)] + np.uint64(ANCHOR))
        least, width = (hashes & ~_POSITION_BITS) | places.astype(np.uint64), 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < reach:
            least = np.minimum(least[: width - reach], least[reach - width :])
        at = (least & _POSITION_BITS).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        count = np.diff(np.append(first, len(at)))
        anchor = at[first]
        found.append(
            np.stack(
                [
                    hashes[anchor].view(np.int64),
                    _hashes(sums, first, count + LENGTH - 1).view(np.int64),
                    first + base,
                    count,
                    anchor - first,
                ]
            )
        )
    return np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)


def transform(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all cyclic suffixes in sorted order; equal ones by their text's number.

    The symbols before these positions are the Burrows-Wheeler transform.
    """
    begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    offset = np.arange(len(symbols)) - begin
    rank, step = symbols.astype(np.int64), 1
    while step < sizes.max():
        key = (rank << 32) | rank[begin + (offset + step) % size]
        rank = np.unique(key, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def merge_transforms(shards: list[np.ndarray], before: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted shards by refining their interleave.

    ``shards`` hold positions in sorted order and ``before`` the symbols in
    front of every position, as small numbers in sorted order. Returns the
    merged positions, in order of as many symbols as all passes moved over,
    and the number of the interval of equal beginnings that each belongs to.
    """
    codes = [before[positions] for positions in shards]
    sources = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(p) for p in shards])
    interval = np.zeros(len(sources), np.int32)
    merged = np.empty(len(sources), before.dtype)
    for _ in range(passes):
        for shard, code in enumerate(codes):
            merged[sources == shard] = code
        order = np.argsort(merged, kind="stable")
        sources, interval, symbol = sources[order], interval[order], merged[order]
        ends = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(ends, out=interval[1:])
    positions = np.empty(len(sources), np.int64)
    for shard, own in enumerate(shards):
        positions[sources == shard] = own
    return positions, interval


def repeated_starts(pieces: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
    """Which windows of each piece also occur in another one.

    A piece is (core, bytes before it, bytes after it); equal numbers stand for
    equal cores. Returns, per piece, whether the window at each start repeats.
    """
    sizes = np.array([len(a) + len(b) + 2 for _, a, b in pieces])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    data = np.frombuffer(b"".join(a + b"\0" + b + b"\0" for _, a, b in pieces), np.uint8)
    symbols = data.astype(np.int64) + 1
    core = starts + np.array([len(a) for _, a, _ in pieces])
    symbols[core] = 257 + np.unique([c for c, _, _ in pieces], return_inverse=True)[1]
    symbols[starts + sizes - 1] = 0

    begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    offset = np.arange(len(symbols)) - begin
    before = np.zeros(len(symbols), np.int64)
    for back in range(STEP, 0, -1):
        before = (before << 20) | symbols[begin + (offset - back) % size]
    distinct, before = np.unique(before, return_inverse=True)
    before = before.astype(np.uint16 if len(distinct) <= 1 << 16 else np.uint32)

    half = len(pieces) // 2
    shards = []
    for low, high in ((0, half), (half, len(pieces))):
        own = slice(starts[low], starts[high - 1] + sizes[high - 1])
        shards.append(transform(symbols[own], starts[low:high] - starts[low], sizes[low:high]) + starts[low])
    positions, interval = merge_transforms(shards, before, DEPTH // STEP)

    whole = np.zeros(len(symbols), bool)
    for at, a, b in zip(starts, (len(p[1]) for p in pieces), (len(p[2]) for p in pieces)):
        whole[at : at + min(a, a + b + 1 - DEPTH) + 1] = True
    inside = whole[positions]
    counts = np.bincount(interval[inside], minlength=interval[-1] + 1)
    repeated = np.zeros(len(symbols), bool)
    repeated[positions[inside]] = counts[interval[inside]] > 1
    return [repeated[at : at + n][whole[at : at + n]] for at, n in zip(starts, sizes)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            tables = [regions(text) for text in utf8_values(rows.column(1))]
            owner = np.repeat(np.arange(len(tables)), [t.shape[1] for t in tables])
            anchor, region, start, starts, place = np.concatenate(tables, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor),
                    pa.array(region),
                    rows.column(0).take(pa.array(owner)),
                    pa.array(start),
                    pa.array(starts.astype(np.int16)),
                    pa.array(place.astype(np.int16)),
                ],
                ["anchor", "region", "key", "start", "starts", "place"],
            )


def _split_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a region in two by the side to which its windows extend the anchor further."""
    side = CORE - ANCHOR
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        out = []
        for anchor, region, starts, place, data in zip(*columns):
            for first, last, core in (
                (0, min(starts - 1, place - side), place - side),
                (max(0, place - side + 1), starts - 1, place),
            ):
                if first <= last:
                    before, middle = data[first:core], data[core : core + CORE]
                    after = data[core + CORE : last + LENGTH]
                    digest = np.frombuffer(middle, np.uint8).astype(np.uint64) + np.uint64(1)
                    digest = _mix((digest * _UP[:CORE]).sum(keepdims=True)).view(np.int64)[0]
                    out.append((int(digest), anchor, region, first, before, after))
        names = ["core", "anchor", "region", "first", "before", "after"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], _PIECES)


_PIECES = pa.schema(
    [
        ("core", pa.int64()),
        ("anchor", pa.int64()),
        ("region", pa.int64()),
        ("first", pa.int32()),
        ("before", pa.binary()),
        ("after", pa.binary()),
    ]
)


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated window starts per region; rows come ordered by core."""
    held: list[tuple] = []
    for batch in batches:
        held.extend(zip(*(c.to_pylist() for c in batch.columns)))
        while len(held) > MERGED_REGIONS:
            cut = MERGED_REGIONS
            while cut < len(held) and held[cut][0] == held[cut - 1][0]:
                cut += 1
            if cut == len(held):
                break
            yield _runs_of(held[:cut])
            held = held[cut:]
    yield _runs_of(held)


def _runs_of(rows: list[tuple]) -> pa.RecordBatch:
    cores = np.array([row[0] for row in rows], np.int64)
    _, index, count = np.unique(cores, return_inverse=True, return_counts=True)
    rows = [row for row, n in zip(rows, count[index]) if n > 1] if len(rows) else []
    out = ([], [], [], [])
    if rows:
        flags = repeated_starts([(core, before, after) for core, _, _, _, before, after in rows])
        for (_, anchor, region, first, _, _), own in zip(rows, flags):
            for low, high in zip(*_runs(own)):
                for column, value in zip(out, (anchor, region, first + low, first + high)):
                    column.append(int(value))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["anchor", "region", "low", "high"])


def _counted_runs(pieces: DataFrame) -> DataFrame:
    """Repeated window starts per region, by counting the hashes of all windows around each core."""
    room = LENGTH - CORE
    last = F.least(F.length("before"), F.length("before") + F.length("after") - room)
    starts = pieces.where(last >= 0).withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    # Bytes of the window before its core; the rest of the room is after it.
    ahead = F.length("before") - F.col("start")
    parts = F.col("before").substr(F.col("start") + 1, ahead), F.col("after").substr(F.lit(1), room - ahead)
    low = (F.col("first") + F.col("start")).cast("long")
    windows = stored(
        starts.select(F.xxhash64("core", ahead, *parts).alias("window"), "anchor", "region", low.alias("low")), "windows"
    )
    # Stored on its own, so Spark can split the partition of a window that very many regions share.
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window").select("anchor", "region", "low", (F.col("low") + 1).alias("high"))


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, low, high): window starts from ``low`` up to before ``high`` repeat.

    Offsets count bytes of the UTF-8 text.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("key").isNotNull())
    key_type = docs.schema["key"].dataType.simpleString()
    columns = f"anchor long, region long, key {key_type}, start long, starts short, place short"
    every = stored(docs.mapInArrow(_find_regions, columns), "regions")
    counted = every.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("region") == F.max("region")).alias("alike")
    )
    # Stored on its own, so the join below reads two plain tables and Spark can
    # split the partition of a passage that very many documents share.
    anchors = stored(counted.where("n > 1").drop("n"), "repeated-anchors")
    repeated = stored(every.join(anchors, "anchor"), "repeated-regions")

    varied = repeated.where("not alike")
    # Distinct regions, each with one place where its bytes can be read.
    distinct = varied.groupBy("anchor", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "starts", "place")).alias("at")
    )
    wanted = distinct.select("anchor", "region", "at.*")
    data = F.col("text").cast("binary").substr(F.col("start").cast("int") + 1, F.col("starts") + LENGTH - 1)
    read = wanted.join(docs, "key").select("anchor", "region", "starts", "place", data.alias("data"))
    pieces = read.mapInArrow(
        _split_regions, "core long, anchor long, region long, first int, before binary, after binary"
    )
    pieces = stored(pieces, "pieces")
    large = stored(pieces.groupBy("core").count().where(F.col("count") > MERGED_REGIONS).select("core"), "large-cores")
    ordered = pieces.join(large, "core", "left_anti").repartition("core").sortWithinPartitions("core")
    runs = ordered.mapInArrow(_repeated_runs, "anchor long, region long, low long, high long")

    # A region that occurs twice as a whole repeats in all its windows.
    copied = distinct.where("n > 1").select(
        "anchor", "region", F.lit(0).cast("long").alias("low"), F.col("at.starts").cast("long").alias("high")
    )
    counted_runs = _counted_runs(pieces.join(large, "core", "left_semi"))
    in_regions = varied.join(runs.unionByName(counted_runs).unionByName(copied), ["anchor", "region"])
    return repeated.where("alike").select(
        "key", F.col("start").alias("low"), (F.col("start") + F.col("starts")).alias("high")
    ).unionByName(
        in_regions.select("key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    )


_RESULT = T.StructType(
    [
        T.StructField("kept", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


@F.arrow_udf(_RESULT)
def _without(texts: pa.Array, windows: pa.Array) -> pa.Array:
    rows = []
    for text, runs in zip(utf8_values(texts), windows.to_pylist()):
        parts, at, spans, removed = [], 0, 0, 0
        end = -1
        for low, high in sorted((run["low"], run["high"]) for run in runs or []):
            stop = high + LENGTH - 1
            if low > end:
                spans += 1
                parts.append(text[at:low])
            removed += max(0, stop - max(low, end))
            at = end = max(end, stop)
        parts.append(text[at:])
        rows.append({"kept": b"".join(parts), "n_bytes": len(text), "n_removed": removed, "n_spans": spans})
    kinds = [("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    return pa.array(rows, pa.struct(kinds))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "deduplicated") -> DataFrame:
    """Add a struct ``out``: the bytes kept of each text and what was removed from it.

    ``kept`` is binary, as a removed passage may begin or end inside a
    character; ``n_spans`` counts the gaps. All occurrences of a repeated
    passage go, also within one document. Null and short texts stay whole.
    Keys are unique; a column already named ``out`` is replaced, others stay.
    """
    windows = repeated_windows(docs, key, text).groupBy(F.col("key").alias("_key"))
    gathered = windows.agg(F.collect_list(F.struct("low", "high")).alias("_windows"))
    joined = docs.join(gathered, docs[key] == gathered["_key"], "left")
    return joined.withColumn(out, _without(F.col(text), F.col("_windows"))).drop("_key", "_windows")
