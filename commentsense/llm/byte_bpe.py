"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by the tiktoken library. A long text is first cut at places
where no match of the split pattern can continue: in front of a space that
follows a visible character. Every piece is then encoded on its own, which
gives the same ids as encoding the whole text while the library's regular
expression only ever sees pieces of bounded size (a single unbroken run of
visible characters stays whole). A very long run of white space is found here and
merged without the expression. Decoding returns raw bytes, so ids that end
inside a character still round-trip.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16

_SAFE_CUT = re.compile(r"(?<=\S) ")
# White space as the library's expression sees it, in runs too long for it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def rank_file_path(folder: str | None = None) -> str:
    """Path of the default rank file below ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local",
        pat_str=pattern,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut ``text`` into pieces of about ``size`` characters that encode independently."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


def encoded_pieces(encoding, text: str) -> Iterator[np.ndarray]:
    """The ids of a text, piece by piece."""
    at = 0
    for run in _LONG_SPACE.finditer(text):
        # The split pattern leaves the last space before a visible character to what follows.
        end = run.end() - (run.end() < len(text))
        yield from (encoding.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[at : run.start()]))
        yield np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32)
        at = end
    yield from (encoding.encode_to_numpy(p, disallowed_special=()) for p in safe_pieces(text[at:]))


def _shared_ranks(spark: SparkSession, rank_file: str):
    """The rank file's bytes (under a megabyte) as a broadcast; executors need no local copy."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(
    docs: DataFrame,
    rank_file: str,
    text: str = "text",
    ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``, without special tokens.

    A null or empty text gives an empty array. A column already named ``ids``
    is replaced; all other columns stay.
    """
    ranks = _shared_ranks(docs.sparkSession, rank_file)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value, pattern)
        rows, ends = [], [0]
        for value in texts:
            size = 0
            for piece in encoded_pieces(encoding, value.as_py() or ""):
                rows.append(piece)
                size += len(piece)
            ends.append(ends[-1] + size)
        flat = np.concatenate(rows).view(np.int32) if rows else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(
    df: DataFrame,
    rank_file: str,
    ids: str = "ids",
    decoded: str = "decoded",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the raw bytes that each row's token ids stand for.

    No ids (or null) give empty bytes. An id outside the vocabulary is an error.
    """
    ranks = _shared_ranks(df.sparkSession, rank_file)

    @F.arrow_udf(T.BinaryType())
    def decoded_bytes(rows: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value, pattern)
        out = [encoding.decode_bytes(row_ids(row).tolist()) for row in rows]
        return pa.array(out, pa.binary())

    return df.withColumn(decoded, decoded_bytes(F.col(ids)))


def row_ids(row: pa.ListScalar) -> np.ndarray:
    """The ids of one row as an array; none for null."""
    return row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)


@F.arrow_udf(T.StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """Lowercase hex SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    digests = [sha256(row_ids(row).astype("<u4").tobytes()).hexdigest() for row in rows]
    return pa.array(digests, pa.string())
