"""Find passages of test questions and answers inside training documents.

Texts are normalised to lower-case words, so case, marks and spacing do not
matter. Every run of ten words of a benchmark item is a pattern, and one
Aho-Corasick automaton over word numbers finds all patterns in a single scan of
a document. Hits are mapped back to character offsets in the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentsense.llm.common import stored
from commentsense.llm.words import kept_in_worker, text_blocks, utf8_values

WINDOW_WORDS = 10
# Words of benchmark text in one automaton; more items are dealt over several ones.
AUTOMATON_WORDS = 300_000
STRETCH_WORDS = 1000
BLOCK_BYTES = 1 << 22

# Lower-cases A-Z and turns every other ASCII byte but digits and a-z into a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _stretches(window: int):
    """Cut items into stretches of normalised words that overlap by all but one word of a window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                words = text.translate(NORMAL).split()
                for at in range(0, max(len(words) - window + 1, min(len(words), 1)), STRETCH_WORDS):
                    part = words[at : at + STRETCH_WORDS + window - 1]
                    rows.append((item, b" ".join(part), len(part)))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())],
                ["item", "words", "n"],
            )

    return cut


class WindowFinder:
    """An automaton over the windows of some items; words are numbered from 1, unknown ones are 0."""

    def __init__(self, stretches: list[tuple[object, bytes]], window: int):
        import ahocorasick

        self.window = window
        self._numbers: dict[bytes, int] = {}
        owners: dict[tuple, set] = {}
        for item, text in stretches:
            ids = [self._numbers.setdefault(word, len(self._numbers) + 1) for word in text.split()]
            for at in range(max(1, len(ids) - window + 1)):
                owners.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        self.windows = list(owners.items())
        for number, (ids, _) in enumerate(self.windows):
            self._automaton.add_word(ids, number)
        if self.windows:
            self._automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words in a normalised text, hits as (first word, end), and the items found."""
        n, tail, hits, seen = 0, (), [], set()
        for block in text_blocks(text, BLOCK_BYTES):
            # The last words of a block are scanned again with the next.
            words = block.split()
            ids = tail + tuple(map(self._numbers.get, words, repeat(0)))
            first = n - len(tail)
            if self.windows:
                for last, number in self._automaton.iter(ids):
                    seen.add(number)
                    hits.append((first + last + 1 - len(self.windows[number][0]), first + last + 1))
            n, tail = n + len(words), ids[max(0, len(ids) - self.window + 1) :]
        return n, hits, set().union(*(self.windows[number][1] for number in seen))


def spans(raw: bytes, normal: bytes, hits: list[tuple[int, int]], n_words: int) -> list[dict]:
    """Maximal runs of hit words, with their first and last character in the original text."""
    edges = np.zeros(n_words + 1, np.int64)
    for first, end in hits:
        edges[first] += 1
        edges[end] -= 1
    hit = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0))
    inside = np.frombuffer(normal, np.uint8) != 32
    borders = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    # Normalising keeps every byte in place; characters are counted by their first bytes.
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    starts, ends = characters[borders[0::2]], characters[borders[1::2]]
    return [
        {"word": int(a), "n_words": int(b - a), "start": int(starts[a]), "end": int(ends[b - 1])}
        for a, b in zip(turns[0::2], turns[1::2])
    ]


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    out: str = "leaks",
    window: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Add a struct ``out`` that says where each whole text repeats a benchmark item.

    It has ``n_words``, ``n_hit`` (words inside any repeated window),
    ``items`` (distinct keys of the items found) and ``spans``: runs of hit words
    as word number, number of words, and character offsets (end excluded).

    A window is ``window`` words in a row; a shorter item is one window. Null and
    empty texts have no words, and such items no windows. Copies of an item count
    once; an item with a null key marks words but is not listed. A column
    already named ``out`` is replaced.

    An automaton holds about ``automaton_words`` words. Larger benchmarks are dealt
    over several automatons, which scan the stored documents one after another.
    """
    spark = docs.sparkSession
    key_type = items.schema[item_key].dataType.simpleString()
    cut = items.select(item_key, item_text).mapInArrow(_stretches(window), f"item {key_type}, words binary, n long")
    cut = stored(cut, "benchmark")
    parts = max(1, -(-(cut.agg(F.sum("n")).first()[0] or 0) // automaton_words))
    found = f"n_words long, n_hit long, items array<{key_type}>, spans array<struct<word:int,n_words:int,start:int,end:int>>"
    docs = docs.withColumn(out, F.lit(None).cast(StructType.fromDDL(found)))
    for part in range(parts):
        table = cut.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(list(zip(table["item"].to_pylist(), table["words"].to_pylist())))
        scanned = docs.withColumn(out, _scan(shared, window, found)(F.col(text), F.col(out)))
        docs = scanned if part == parts - 1 else stored(scanned, "scanned")
    return docs


def _scan(shared, window: int, found: str):
    name = uuid.uuid4().hex

    @F.arrow_udf(found)
    def scanned(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        finder = kept_in_worker(name, lambda: WindowFinder(shared.value, window))
        rows = []
        for raw, before in zip(utf8_values(texts), earlier.to_pylist()):
            normal = raw.translate(NORMAL)
            n, hits, items = finder.find(normal)
            items.discard(None)
            if before:
                hits += [(s["word"], s["word"] + s["n_words"]) for s in before["spans"]]
                items.update(before["items"])
            runs = spans(raw, normal, hits, n) if hits else []
            n_hit = sum(run["n_words"] for run in runs)
            rows.append({"n_words": n, "n_hit": n_hit, "items": sorted(items), "spans": runs})
        kind = pa.struct(
            [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", earlier.type.field("items").type), ("spans", earlier.type.field("spans").type)]
        )
        return pa.array(rows, kind)

    return scanned
