"""Words of a text, and results remembered per word within a Python worker."""

from __future__ import annotations

import gc
import threading
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

MAX_KNOWN_WORDS = 250_000

IDLE_SECONDS = 5.0

_kept: dict[str, object] = {}
_watch: threading.Thread | None = None


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty.

    Splitting such bytes cuts at ASCII white space only, and lower-casing them
    changes only A-Z.
    """
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def text_blocks(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """Cut a long text before spaces into blocks of about ``size`` bytes."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


class WordMemory:
    """A dictionary of words whose values are computed in bulk when first needed.

    When it is full, words that were only needed once are forgotten.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable], limit: int = MAX_KNOWN_WORDS):
        self._compute, self._limit = compute, limit
        self._known: dict[bytes, object] = {}
        self._again: set[bytes] = set()

    def learn(self, texts: list[list[bytes]]) -> dict[bytes, object]:
        """The memory, complete for the words of ``texts`` until the next call."""
        if len(self._known) > self._limit:
            again = self._again if len(self._again) < self._limit // 2 else ()
            self._known, self._again = {word: self._known[word] for word in again}, set()
        known = self._known
        words = set().union(*texts)
        new = list(words.difference(known))
        self._again.update(words.difference(new))
        if new:
            known.update(zip(new, self._compute(new)))
        return known


def _release() -> None:
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def _release_when_idle() -> None:
    """Free the kept object once this worker has had nothing to do for a while."""
    busy = time.process_time()
    while _kept:
        time.sleep(IDLE_SECONDS)
        now = time.process_time()
        if now - busy < IDLE_SECONDS / 100:
            _release()
        busy = now


def kept_in_worker(name: str, build: Callable[[], object]) -> object:
    """``build()``, kept for later tasks in the same Python worker under a unique name.

    Only the latest object is kept, and only while there is work: Spark leaves
    workers waiting after a job, next to those of the following one.
    """
    global _watch
    kept = _kept.get(name)
    if kept is None:
        _release()
        kept = _kept[name] = build()
        if _watch is None or not _watch.is_alive():
            _watch = threading.Thread(target=_release_when_idle, daemon=True)
            _watch.start()
    return kept
