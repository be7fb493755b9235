"""Line-first cleaning of documents.

Every line is judged on its own (symbol noise, navigation bars, shouting,
boilerplate, menu entries, repeats of an earlier line). Failing lines are removed, and a
document that loses too much of its text this way is rejected. Beside that
verdict stand a few plain per-document counts with fixed limits of their own.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of anything but the six ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MAX_LOST_SHARE = 0.4

# Phrases of site furniture; a short line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "log in",
    "privacy policy",
    "sign up",
    "subscribe to our",
    "terms of service",
    "terms of use",
)
BOILERPLATE_MAX_WORDS = 20

_SYMBOL = re.compile("[" + re.escape(SYMBOLS) + "]")
_BAR = re.compile(r"(?:^|\s)[|>»•·/](?=\s|$)")
_BOILERPLATE = re.compile(rf"\b(?:{'|'.join(map(re.escape, BOILERPLATE))})\b")
# The last visible character of a line that closes a sentence, a quotation or a list entry.
_CLOSED = re.compile(r"[.!?:;,…。！？\"'”’»)\]]\s*$")

RESULT = T.StructType(
    [
        T.StructField("clean_text", T.StringType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("n_removed_lines", T.LongType()),
        T.StructField("lost_share", T.DoubleType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def repeated_words(words: list[str], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, until = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, until)
            until = start + size
    return covered


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule a line breaks, or None for a clean one.

    ``symbols``: every third word carries a markup symbol. ``navigation``:
    separators stand between the words. ``shouting``: five or more words,
    nearly all letters capitals, and exclamation marks. ``boilerplate``: a
    short line with a phrase of site furniture. ``menu``: two or more words,
    most with a capital first letter, and no closing mark at the end.
    """
    bars = len(_BAR.findall(line))
    if bars >= 3 and 5 * bars >= len(words):
        return "navigation"
    if _SYMBOL.search(line) and 3 * sum(1 for w in words if _SYMBOL.search(w)) >= len(words):
        return "symbols"
    if len(words) >= 5 and "!" in line and line.upper() == line and line.lower() != line:
        return "shouting"
    if len(words) <= BOILERPLATE_MAX_WORDS and _BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if len(words) >= 2 and not _CLOSED.search(line) and 2 * sum(w[0].isupper() for w in words) > len(words):
        return "menu"
    return None


def judge(text: str | None, max_lost_share: float = MAX_LOST_SHARE) -> dict:
    """All results for one text; a null text counts as one without words."""
    text = text or ""
    words = WORD.findall(text)
    seen, kept_lines, dup_lines, removed, lost = set(), [], 0, 0, 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own:
            repeat = line in seen
            seen.add(line)
            dup_lines += repeat
            if repeat or line_fault(line, own):
                removed += 1
                lost += sum(map(len, own))
                continue
        kept_lines.append(line)
    word_chars = sum(map(len, words))
    n_repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    share = lost / word_chars if word_chars else 0.0
    return {
        "clean_text": "\n".join(kept_lines),
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(_SYMBOL.findall(text)),
        "n_dup_lines": dup_lines,
        "n_repeat_words": n_repeat,
        "n_removed_lines": removed,
        "lost_share": share,
        "base_failed": failed,
        "kept": not failed and share <= max_lost_share,
    }


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    out: str = "quality",
    max_lost_share: float = MAX_LOST_SHARE,
) -> DataFrame:
    """Add a struct ``out`` with the cleaned text, the counts and the verdict of each document.

    ``base_failed``: under 10 words, or over a fifth of the words lie in
    repeated five-word windows. ``kept``: not ``base_failed``, and at most
    ``max_lost_share`` of the word characters were in removed lines. A null or
    empty text has no words and fails. All other columns stay.
    """

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        rows = [judge(value.as_py(), max_lost_share) for value in texts]
        return pa.array(rows, _ARROW_RESULT)

    return docs.withColumn(out, judged(F.col(text)))


_ARROW_RESULT = pa.struct(
    [
        ("clean_text", pa.string()),
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("n_removed_lines", pa.int64()),
        ("lost_share", pa.float64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
    ]
)
