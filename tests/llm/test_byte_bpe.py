"""Byte-level BPE: same ids as the library on whole texts, and an exact round trip."""

from __future__ import annotations

import base64

import tiktoken

from commentsense.llm import byte_bpe

TEXTS = [
    "It's 12 o'clock,  isn't it?\n\n\tYes ",
    None,
    "",
    " ",
    "   \n ",
    "naïve 東京 🙂 <|endoftext|>",
    "a" * 5000,
    "word " * 40000,
    ("x1 y's   \n" * 9000) + " ",
    "It's 12 o'clock,  isn't it?\n\n\tYes ",
]


def _library():
    with open(byte_bpe.rank_file_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(
        "whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_ids_equal_the_library_on_whole_texts_and_round_trip(make_docs):
    library = _library()
    ranks = byte_bpe.rank_file_path()
    docs = make_docs(TEXTS, ids="clash", decoded=1)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_join_to_the_text_and_encode_alike():
    library = _library()
    text = "".join(f"w{i} \n  {i}, b\x1c c" for i in range(300))
    pieces = byte_bpe.safe_pieces(text, 10)
    assert len(pieces) > 50 and "".join(pieces) == text
    assert sum((library.encode_ordinary(p) for p in pieces), []) == library.encode_ordinary(text)


def test_long_white_space():
    """Runs that the library encodes itself, and one that is too long for it."""
    library = _library()
    ids = lambda text: [i for piece in byte_bpe.encoded_pieces(library, text) for i in piece.tolist()]
    for run in (" " * 20_000, "\n" * 15_000, " \n\u3000\t" * 4000, "\x1c" * 12_000):
        for text in (f"one{run}two", f"one{run}", f"{run}!", run, f"a{run}b c{run} d"):
            assert ids(text) == library.encode_ordinary(text)
    for space in " \n":
        text = "one" + space * 3_000_000 + "two"
        assert library.decode_bytes(ids(text)) == text.encode()


def test_empty_table(make_docs):
    ranks = byte_bpe.rank_file_path()
    assert byte_bpe.decode(byte_bpe.encode(make_docs([]), ranks), ranks).collect() == []
