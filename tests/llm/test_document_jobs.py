"""The jobs over a folder's ``documents``: every digest column against a plain Python version.

The texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from commentsense.llm import byte_bpe, packing
from commentsense.llm import document_jobs as D

PASSAGE = "".join(f"clause {i} of the shared notice, " for i in range(12))
TEXTS = [
    None,
    "",
    "One two  three\nfour é 東京 🙂",
    "One two  three\nfour é 東京 🙂",
    f"First document. {PASSAGE}",
    f"{PASSAGE} Another ending, with its own words.",
    "word " * 3000,
    " \n",
]


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(make_docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    make_docs(TEXTS, ids="clash", fingerprint=1).write.parquet(f"{path}/documents.parquet")
    return path


def test_encoded_documents(spark, folder):
    with open(byte_bpe.rank_file_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in D.encode_documents(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        row = rows[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), _sha(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == _sha((text or "").encode())


def test_packed_documents(spark, folder):
    whole = Tokenizer.from_file(packing.tokenizer_path())
    covered = dict.fromkeys(range(len(TEXTS)), 0)
    for row in D.pack_documents(spark, folder).collect():
        ids = whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        part = np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(part), len(ids))
        covered[row.doc_id] += row.length / len(ids)
    assert all(share == pytest.approx(1) for share in covered.values())


def test_documents_without_repeated_passages(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    windows = [[t[i : i + 200] for i in range(len(t) - 199)] for t in data]
    seen, again = set(), set()
    for window in (w for own in windows for w in own):
        (again if window in seen else seen).add(window)
    rows = {r.doc_id: r for r in D.remove_repeated_passages(spark, folder).collect()}
    for doc_id, (text, own) in enumerate(zip(data, windows)):
        gone = bytearray(len(text))
        for start, window in enumerate(own):
            if window in again:
                gone[start : start + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), sum(gone), _sha(kept))
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert rows[4].n_removed >= len(PASSAGE)


def test_fingerprints_of_edited_copies(spark, folder):
    rows = {r.doc_id: r for r in D.fingerprint_documents(spark, folder).collect()}
    texts = [t or "" for t in TEXTS]

    def likeness(a: str, b: str) -> float:
        return 1 - (int(a, 16) ^ int(b, 16)).bit_count() / (4 * len(a))

    for doc_id, text in enumerate(texts):
        after = (doc_id + 1) % len(texts)
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), _sha(edited.encode()))
        assert row.near_edited == pytest.approx(likeness(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(likeness(row.fingerprint, rows[after].fingerprint))
    assert rows[2].fingerprint == rows[3].fingerprint
    # Document 0 is searched for; it has no words, like two others.
    assert rows[0].near_fingerprints == [rows[0].fingerprint]
    assert rows[0].n_near == 3 and rows[1].n_near is None
