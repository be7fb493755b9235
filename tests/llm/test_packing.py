"""Packing: every id in exactly one piece, gapless windows, little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from commentsense.llm import packing

TEXTS = [None, "", " ", "It's Ended!!! x1. Ünd, ÜND? ΣΑΣ. e\u0301. a\u0301 ... <|ENDOFTEXT|>.", "Hello, World's END 12", "a\x1cb c É", "<|endoftext|> x", "Mİ? İ, \u0958, \u0915\u093c!", "z" * 3000] + [
    f"some words {i} " * (i * i) for i in range(1, 40)
]


def test_pieces_rebuild_the_ids_and_fill_windows(make_docs):
    path = packing.tokenizer_path()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    docs = make_docs(TEXTS + TEXTS, ids="clash", start=1)
    pieces, windows = defaultdict(dict), defaultdict(dict)
    for row in packing.pack(docs, path, window=256).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids and row.start not in pieces[row.doc_id]
        pieces[row.doc_id][row.start] = (ids, row.doc_tokens)
        windows[row.sequence_id][row.offset] = len(ids)
    for doc_id, text in enumerate(TEXTS + TEXTS):
        ids = [i for _, (part, _) in sorted(pieces[doc_id].items()) for i in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for _, total in pieces[doc_id].values()} == {len(ids)}
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 256


def test_padding_is_small_and_most_documents_stay_whole():
    rng = random.Random(5)
    packer = packing.WindowPacker(2048)
    sizes = [min(6000, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(4000)]
    for key, size in enumerate(sizes):
        packer.add(key, b"abcd" * size)
    packer.refill(last=True)
    fill = defaultdict(int)
    for _, _, ids, _, window, _ in packer.done:
        fill[window] += len(ids) // 4
    # Full windows, and a few shorter ones that need no padding either.
    assert sum(fill.values()) == sum(sizes) and all(n & (n - 1) == 0 for n in fill.values())
    assert sum(n < 2048 for n in fill.values()) <= 11
    needed = sum(1 + (size - 1) // 2048 for size in sizes)
    assert len(packer.done) < 1.05 * needed


def test_documents_of_an_awkward_size_keep_few_windows_open():
    packer = packing.WindowPacker(100, max_open=10)
    for key in range(1000):
        packer.add(key, b"abcd" * 60)
        assert packer.n_open <= 11
    packer.refill(last=True)
    assert len({p[4] for p in packer.done}) < 700  # 1000 if no document were cut


def test_topping_up_leaves_the_fuller_windows_as_placed():
    packer = packing.WindowPacker(100)
    for key, size in enumerate([90] * 9 + [60]):
        packer.add(key, b"abcd" * size)
    packer.refill(last=True)
    # Nine windows hold 90 ids each; only the document of 60 ids is cut to fill six of them up,
    # and one of 90 fills the other two and leaves 70.
    whole = [p[0] for p in packer.done if len(p[2]) == 90 * packing.ID_BYTES]
    assert len(whole) == 8 and {p[0] for p in packer.done if p[1]} <= {8, 9}


def test_empty_table(make_docs):
    assert packing.pack(make_docs([]), packing.tokenizer_path()).collect() == []
