"""Pack tokenized documents into fixed windows with the online sum-of-squares rule.

A document longer than a window is cut into full windows and a rest. Every
other piece goes, as it arrives, to the fill level that keeps the sum of
squared counts of partly filled windows smallest. The counts live in one array
with an entry per level, so choosing costs the same however much was packed
before. Each Spark partition packs its own documents.

Sizes that do not add up to whole windows would leave ever more windows open.
So when too many are open, and at the end of a partition, the fullest ones are
topped up from the emptiest, cutting documents at window ends; the others stay as
placed. The last rest goes to shorter windows whose lengths are powers of two.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections import deque
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from commentsense.llm.words import WordMemory, kept_in_worker, utf8_values

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
MAX_OPEN_WINDOWS = 2048
ID_BYTES = 4
MAX_KNOWN = 300_000
CLOSING_MARKS = b"!#$%&*,.:;?"


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the default tokenizer below ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Token ids of texts, remembered per word.

    For a tokenizer that ignores case and cuts texts at white space and between
    letters and marks: the ids of a text are those of its words in a row, and
    a word's closing marks can be coded apart from its letters. Ids are kept as
    little-endian 32-bit bytes.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # Their strings in a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._parts = WordMemory(self._encode_parts, MAX_KNOWN)
        self._memory = WordMemory(self._encode_words, MAX_KNOWN)

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        texts = [part.decode() for part in parts]
        coded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", part.ids).tobytes() for part in coded]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # Two flat lists, since a small list per word would take longer than the words themselves.
        heads, marks = [], []
        for word in words:
            letters = word.rstrip(CLOSING_MARKS)
            # Some letters become a letter and a combining mark, which joins the marks after it.
            if letters.isalpha() or normalize("NFC", letters.decode()).lower().isalpha():
                heads.append(letters.lower())
                marks.append(word[len(letters) :])
            else:
                heads.append(word)
                marks.append(b"")
        known = self._parts.learn([heads, marks])
        return [known[head] + known[mark] for head, mark in zip(heads, marks)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, without special tokens around them."""
        split = [text.split() for text in texts]
        known = self._memory.learn(split)
        return [b"".join(map(known.__getitem__, words)) for words in split]


class WindowPacker:
    """Online packing of byte-coded id runs; ``done`` collects finished pieces.

    A piece is (key, start, ids, key's total, window number, offset).
    """

    def __init__(self, size: int = WINDOW, first: int = 0, max_open: int = MAX_OPEN_WINDOWS):
        self.size, self.next, self.max_open = size, first, max_open
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.n_open = 0
        self.done: list[tuple] = []

    def add(self, key, ids: bytes) -> None:
        """Pack one document's ids."""
        total = len(ids) // ID_BYTES
        start = 0
        while total - start >= self.size:
            part = ids[start * ID_BYTES : (start + self.size) * ID_BYTES]
            self._finish([(key, start, part, total)])
            start += self.size
        if start < total:
            self._place((key, start, ids[start * ID_BYTES :], total))
        if self.n_open > self.max_open:
            self.refill()

    def _place(self, piece: tuple) -> None:
        n = len(piece[2]) // ID_BYTES
        levels, last = self.levels, self.size - n
        # Change of the sum of squares when a window moves from level h to h + n;
        # full windows no longer count. Level 0 stands for a new window.
        change = 2 * (levels[n : self.size + 1] - levels[: last + 1]) + 2
        change[0] = 2 * levels[n] + 1
        change[last] = 1 - 2 * levels[last]
        usable = levels[: last + 1] > 0
        usable[0] = True
        candidates = np.flatnonzero(usable)
        best = change[candidates]
        level = int(candidates[len(best) - 1 - int(best[::-1].argmin())])
        if level:
            window = self.open[level].pop()
            levels[level] -= 1
            self.n_open -= 1
        else:
            window = []
        window.append(piece)
        if level + n == self.size:
            self._finish(window)
        else:
            self.open[level + n].append(window)
            levels[level + n] += 1
            self.n_open += 1

    def _finish(self, window: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in window:
            self.done.append((key, start, ids, total, self.next, offset))
            offset += len(ids) // ID_BYTES
        self.next += 1

    def refill(self, last: bool = False) -> None:
        """Top up the fullest open windows from the emptiest until half of the limit stay open.

        The ``last`` time, one stays open and is divided into windows of power-of-two lengths.
        """
        windows = deque((level, w) for level in range(self.size - 1, 0, -1) for w in self.open[level])
        keep = 1 if last else max(1, self.max_open // 2)
        while len(windows) > keep:
            level, window = windows.popleft()
            while level < self.size and windows:
                low, source = windows.pop()
                head, rest = _cut(source.pop(), self.size - level)
                window.append(head)
                taken = len(head[2]) // ID_BYTES
                level, low = level + taken, low - taken
                if rest:
                    source.append(rest)
                if low:
                    windows.append((low, source))
            if level == self.size:
                self._finish(window)
            else:
                windows.append((level, window))
        if last and windows:
            self._divide(*windows.pop())
        self.open = [[] for _ in range(self.size)]
        self.levels[:] = 0
        self.n_open = len(windows)
        for level, window in windows:
            self.open[level].append(window)
            self.levels[level] += 1

    def _divide(self, level: int, pieces: list[tuple]) -> None:
        """Lay the pieces of one window out in windows of power-of-two lengths."""
        pieces = pieces[::-1]
        while level:
            room = 1 << (level.bit_length() - 1)
            level -= room
            window = []
            while room:
                head, rest = _cut(pieces.pop(), room)
                window.append(head)
                room -= len(head[2]) // ID_BYTES
                if rest:
                    pieces.append(rest)
            self._finish(window)


def _cut(piece: tuple, room: int) -> tuple[tuple, tuple | None]:
    """The first ``room`` ids of a piece, and what is left of it."""
    key, start, ids, total = piece
    head, rest = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
    return (key, start, head, total), (key, start + room, rest, total) if rest else None


PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into windows.

    Returns one row per piece: the document's key, ``start`` (ids of the
    document before the piece), ``ids`` (little-endian 32-bit), ``doc_tokens``
    (all ids of the document), ``sequence_id`` and ``offset`` in that sequence.
    A null or empty text is its end id alone. Windows are ``window`` long but
    for a few at the end of a partition, whose lengths are powers of two.
    Only key and text are used, so other columns cannot clash.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    name, end = uuid.uuid4().hex, np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_in_worker(name, lambda: WordTokenizer(definition.value))
        packer = WindowPacker(window, TaskContext.get().partitionId() << 40)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                coded = tokenizer.encode(utf8_values(rows.column(1)))
                for own, ids in zip(rows.column(0).to_pylist(), coded):
                    packer.add(own, ids + end)
                yield _pieces(packer, kind, key)
        if kind is not None:
            packer.refill(last=True)
            yield _pieces(packer, kind, key)

    return docs.select(key, text).mapInArrow(packed, f"`{key}` {key_type}, {PIECES}")


def _pieces(packer: WindowPacker, kind: pa.DataType, key: str) -> pa.RecordBatch:
    columns = list(zip(*packer.done)) or [[]] * 6
    packer.done = []
    own, start, ids, total, sequence, offset = columns
    return pa.RecordBatch.from_arrays(
        [
            pa.array(own, kind),
            pa.array(start, pa.int64()),
            pa.array(ids, pa.binary()),
            pa.array(total, pa.int64()),
            pa.array(sequence, pa.int64()),
            pa.array(offset, pa.int64()),
        ],
        [key, "start", "ids", "doc_tokens", "sequence_id", "offset"],
    )
