"""Repeated passages against brute force on small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from commentsense.llm import repeated_passages as R


def _expected(texts: list[bytes]) -> list[tuple[bytes, int, int]]:
    n = R.LENGTH
    counts = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - n + 1):
            if counts[t[i : i + n]] > 1:
                gone[i : i + n] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(6))
    fresh = lambda n: "".join(word() for _ in range(n // 6 + 1))[:n]
    shared = [fresh(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    texts: list[str | None] = [None, "", "x" * 199, "x" * 200, "y" * 200, "z" * 700, "ab" * 150, "é" * 300]
    for _ in range(60):
        parts = [fresh(rng.randrange(0, 300))]
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(0, 60)
            parts += [passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut], fresh(rng.randrange(0, 80))]
        texts.append("".join(parts))
    return texts + texts[-3:] + [texts[-1][:350] + "!" + texts[-1][350:]]


def test_removed_bytes_equal_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(R, "SEGMENT", 500)
    for seed in range(2):
        texts = _texts(seed)
        rows = R.remove_repeats(make_docs(texts, anchor=1, key="clash", low=3)).collect()
        got = {r.doc_id: r.deduplicated for r in rows}
        for i, (kept, removed, spans) in enumerate(_expected([(t or "").encode() for t in texts])):
            assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, removed, spans), i
            assert got[i].n_bytes == len((texts[i] or "").encode())


def test_a_core_with_many_regions_is_never_gathered(make_docs, monkeypatch):
    rng = random.Random(6)
    fresh = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared, edges = fresh(190), [fresh(12) for _ in range(3)]
    texts = [fresh(40) + rng.choice(edges) + shared + rng.choice(edges) + fresh(40) for _ in range(60)]
    monkeypatch.setattr(R, "MERGED_REGIONS", 5)
    gathered = R._repeated_runs

    def bounded(batches):
        def checked():
            for batch in batches:
                assert max(Counter(batch.column(0).to_pylist()).values(), default=0) <= 5
                yield batch

        return gathered(checked())

    monkeypatch.setattr(R, "_repeated_runs", bounded)
    rows = R.remove_repeats(make_docs(texts)).collect()
    got = {r.doc_id: r.deduplicated for r in rows}
    for i, (kept, removed, spans) in enumerate(_expected([t.encode() for t in texts])):
        assert removed and (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, removed, spans), i


def test_merged_transforms_are_in_suffix_order():
    rng = np.random.default_rng(4)
    sizes = np.full(40, 12)
    starts = np.arange(40) * 12
    symbols = rng.integers(1, 3, 480)
    symbols[starts + 11] = 0
    cyclic = lambda p: np.roll(symbols[p // 12 * 12 : p // 12 * 12 + 12], -(p % 12))[:9].tolist()
    before = np.array([symbols[p - 1] if p % 12 else symbols[p + 11] for p in range(480)], np.uint16)
    shards = [R.transform(symbols[:240], starts[:20], sizes[:20]), R.transform(symbols[240:], starts[:20], sizes[:20]) + 240]
    positions, interval = R.merge_transforms(shards, before, 9)
    ordered = [cyclic(p) for p in positions]
    assert ordered == sorted(ordered)
    assert (np.diff(interval) == [int(a != b) for a, b in zip(ordered, ordered[1:])]).all()


def test_empty_table(make_docs):
    assert R.remove_repeats(make_docs([])).collect() == []
