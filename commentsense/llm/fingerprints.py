"""SimHash fingerprints of documents and search within a Hamming radius, in SQL functions only.

Every distinct word of a text votes with its hash: for each bit, the weight of
the words that have it set is set against the rest. Long words weigh more, as
short ones are shared by most texts of a language. Votes are summed in 32-bit
lanes, two to a long, so one addition serves two bits.

For the search, a fingerprint is cut into one block more than the radius. Two
fingerprints within the radius agree in at least one block, so each is listed in
one table per block, sorted by that block first, and only rows that share a
block are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 2  # 64-bit halves
BITS = 64 * PARTS
RADIUS = 3
MAX_WEIGHT = 15
LANE_BITS = 32  # room for over 200 million distinct words in a text
LANES = 0x0000000100000001
WHITE_SPACE = "[ \\t-\\r]+"

_SUMS = [(part, shift) for part in range(PARTS) for shift in range(LANE_BITS)]


def _word_votes(word: Column) -> list[Column]:
    """Weighted lane sums of one word, for each half and shift."""
    weight = F.least(F.length(word), F.lit(MAX_WEIGHT)).cast("long")
    halves = [F.xxhash64(word), F.xxhash64(word, F.lit(1))]
    return [
        (F.shiftright(halves[part], shift).bitwiseAND(F.lit(LANES)) * weight).alias(f"v{part}_{shift}")
        for part, shift in _SUMS
    ]


def _half(part: int) -> Column:
    """The 64-bit half whose bits outweigh their absence."""
    bits = [
        F.when(2 * F.col(f"b{part}_{bit}") > F.col("_total"), F.expr(f"shiftleft(1L, {bit})")).otherwise(F.lit(0))
        for bit in range(64)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Rows (keys, ``print``): one fingerprint, an array of two longs, per distinct ``keys``.

    ``keys`` identify a text and are carried along. Equal texts have equal
    fingerprints; null and empty texts, and texts of white space, have zero.
    """
    own = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    named = [f"_k{i}" for i in range(len(keys))]
    words = F.array_distinct(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE))
    terms = docs.select(*own, F.explode(words).alias("_word"))
    weight = F.least(F.length("_word"), F.lit(MAX_WEIGHT)).cast("long").alias("_weight")
    votes = terms.select(*named, weight, *_word_votes(F.col("_word")))
    sums = votes.groupBy(*named).agg(
        F.sum("_weight").alias("_total"), *[F.sum(f"v{p}_{s}").alias(f"v{p}_{s}") for p, s in _SUMS]
    )
    lanes = [
        F.shiftrightunsigned(f"v{p}_{s}", LANE_BITS * lane).bitwiseAND(F.lit(0xFFFFFFFF)).alias(f"b{p}_{s + LANE_BITS * lane}")
        for p, s in _SUMS
        for lane in range(2)
    ]
    counted = sums.select(*named, "_total", *lanes)
    return counted.select(
        *[F.col(n).alias(k) for n, k in zip(named, keys)],
        F.array(*[_half(part) for part in range(PARTS)]).alias("print"),
    )


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of bits in which two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return reduce(
        lambda x, y: x + y, [F.bit_count(a[part].bitwiseXOR(b[part])) for part in range(PARTS)]
    )


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits, 0 to 1; about a half for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def as_hex(value: Column | str) -> Column:
    """A fingerprint as lowercase hexadecimal text."""
    value = F.col(value) if isinstance(value, str) else value
    return F.lower(F.concat(*[F.lpad(F.hex(value[part]), 16, "0") for part in range(PARTS)]))


def _blocks(value: str, radius: int) -> Column:
    """The blocks of a fingerprint, as text: one more than the radius."""
    size = BITS // 4 // (radius + 1)
    digits = as_hex(value)
    return F.array(
        *[F.substring(digits, 1 + i * size, size if i < radius else BITS) for i in range(radius + 1)]
    )


def find_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows (``print``, ``found``, ``n``): each distinct fingerprint within ``radius`` of a query.

    Both inputs have a ``print`` column. ``n`` is how often the found one occurs
    in ``prints``; join it back on the fingerprint to name the documents. Repeated
    fingerprints are searched once, and a query finds its own.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    counted = prints.groupBy("print").agg(F.count(F.lit(1)).alias("_n"))

    def tables(df: DataFrame, name: str, *more: str) -> DataFrame:
        blocks = _blocks("print", radius)
        return df.select(
            F.col("print").alias(name), blocks.alias(f"{name}_blocks"), *more, F.posexplode(blocks).alias("_table", "_block")
        )

    met = tables(queries.select("print").distinct(), "_query").join(
        tables(counted, "_other", "_n"), ["_table", "_block"]
    )
    # Rows that agree in several blocks meet several times; the first one counts.
    agree = F.zip_with("_query_blocks", "_other_blocks", lambda a, b: a == b)
    first = F.array_position(agree, True) == F.col("_table") + 1
    near = met.where((distance("_query", "_other") <= radius) & first)
    return near.select(F.col("_query").alias("print"), F.col("_other").alias("found"), F.col("_n").alias("n"))


def count_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows (``print``, ``n_near``, ``near``) for each query of ``find_near``.

    ``n_near`` counts all fingerprints found, repeats included. ``near`` lists the
    distinct ones in ascending order as hexadecimal text; the radius bounds their number.
    """
    return find_near(prints, queries, radius).groupBy("print").agg(
        F.sum("n").alias("n_near"), F.array_sort(F.collect_list(as_hex("found"))).alias("near")
    )
