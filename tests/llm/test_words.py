"""The word memory keeps what is needed again and stays small."""

from __future__ import annotations

import time

from commentsense.llm import words
from commentsense.llm.words import WordMemory, text_blocks


def test_words_needed_once_are_forgotten_first():
    asked = []
    memory = WordMemory(lambda words: asked.extend(words) or [len(w) for w in words], limit=40)
    for i in range(30):
        words = [b"often", b"also"] + [b"w%d" % j for j in range(10 * i, 10 * i + 10)]
        known = memory.learn([words[:6], words[6:]])
        assert [known[w] for w in words] == [len(w) for w in words] and len(known) <= 52
    assert asked.count(b"often") == asked.count(b"also") == 1


def test_blocks_join_to_the_text():
    text = b"ab cde  f " * 9 + b"long" * 20
    blocks = list(text_blocks(text, 7))
    assert b"".join(blocks) == text and len(blocks) > 5
    assert [w for block in blocks for w in block.split()] == text.split()
    assert list(text_blocks(b"")) == []


def test_an_idle_worker_lets_go(monkeypatch):
    monkeypatch.setattr(words, "IDLE_SECONDS", 0.2)
    monkeypatch.setattr(words, "_kept", {})
    monkeypatch.setattr(words, "_watch", None)
    built = []
    build = lambda: built.append(1) or [len(built)]
    assert words.kept_in_worker("a", build) is words.kept_in_worker("a", build)
    assert words.kept_in_worker("b", build) == [2] and list(words._kept) == ["b"]
    time.sleep(1.5)
    assert words._kept == {} and words.kept_in_worker("b", build) == [3]
