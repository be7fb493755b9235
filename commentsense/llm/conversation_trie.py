"""A prefix trie of conversations: which ones begin with the same turns, and what sharing them saves.

A conversation is a path of prefix digests, one per turn. Each task inserts its
conversations in batches into a Z-fast trie: a compacted trie whose nodes are
found by a hash of the prefix at their "two-fattest" depth, so a conversation's
place is located by a binary search over its length. The edges of a finished
batch are expanded to one row per depth, with the members already summed, and
Spark merges the rows of all batches. A beginning that many conversations share
is thus one row per batch, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentsense.llm.common import stored

DIGEST_BYTES = 16
ROOT = b""
# Turns of the conversations in one trie; then its nodes are handed on and a new one begins.
BATCH_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"


class _Node:
    """An edge of the compacted trie: the turns after depth ``low`` up to ``high`` of ``path``."""

    __slots__ = ("low", "high", "path", "words", "children", "least", "sums")

    def __init__(self, low: int, high: int, path: list[bytes], words: list[int], n_sums: int):
        self.low, self.high, self.path, self.words = low, high, path, words
        self.children: dict[bytes, _Node] = {}
        self.least, self.sums = None, [0] * n_sums


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Compacted trie of paths; ``path[d - 1]`` stands for the first ``d`` turns."""

    def __init__(self, n_sums: int):
        self.n_sums, self.turns = n_sums, 0
        self.root = _Node(0, 0, [], [], n_sums)
        self.handles: dict[bytes, _Node] = {}

    def _handle(self, node: _Node) -> bytes:
        return node.path[two_fattest(node.low, node.high) - 1]

    def exit_node(self, path: list[bytes]) -> _Node:
        """The node on whose edge the path ends or leaves the trie."""
        low, high, node = 0, len(path), self.root
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth - 1])
            if found is None:
                high = depth - 1
            elif found.high <= len(path) and found.path[found.high - 1] == path[found.high - 1]:
                node, low = found, found.high
            else:
                return found
        return node.children.get(path[node.high], node) if node.high < len(path) else node

    def insert(self, path: list[bytes], words: list[int], least: tuple, values: list[int]) -> None:
        """Add a conversation: ``least`` is compared and ``values`` are summed among members."""
        node = self.exit_node(path)
        common, end = node.low, min(node.high, len(path))
        while common < end:
            middle = (common + end + 1) // 2
            if node.path[middle - 1] == path[middle - 1]:
                common = middle
            else:
                end = middle - 1
        if common < node.high:
            node = self._split(node, common)
        if common < len(path):
            leaf = _Node(common, len(path), path, words, self.n_sums)
            node.children[path[common]] = leaf
            self.handles[self._handle(leaf)] = leaf
            self.turns += len(path)
            node = leaf
        node.least = least if node.least is None else min(node.least, least)
        node.sums = [a + b for a, b in zip(node.sums, values)]

    def _split(self, node: _Node, depth: int) -> _Node:
        """Cut a node's edge at ``depth``; returns the upper part, which takes its place."""
        upper = _Node(node.low, depth, node.path, node.words, self.n_sums)
        del self.handles[self._handle(node)]
        # The parent refers to the node by the first turn of its edge.
        parent = self.exit_node(node.path[: node.low]) if node.low else self.root
        parent.children[node.path[node.low]] = upper
        upper.children[node.path[depth]] = node
        node.low = depth
        self.handles[self._handle(node)] = node
        self.handles[self._handle(upper)] = upper
        return upper

    def expanded(self) -> Iterator[tuple]:
        """(node, parent, depth, words before it, least, *sums) of every depth on every edge."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            for child in node.children.values():
                node.least = child.least if node.least is None else min(node.least, child.least)
                node.sums = [a + b for a, b in zip(node.sums, child.sums)]
        if self.root.least is not None:
            yield ROOT, None, 0, 0, self.root.least, *self.root.sums
        for node in order[1:]:
            for depth in range(node.low + 1, node.high + 1):
                parent = node.path[depth - 2] if depth > 1 else ROOT
                before = node.words[depth - 2] if depth > 1 else 0
                yield node.path[depth - 1], parent, depth, before, node.least, *node.sums


def conversation_paths(turns: DataFrame, ids: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, path, words): digests of a conversation's beginnings and the words up to each turn."""
    role_text = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)]
    # The length keeps a role's end apart from the text's beginning.
    digest = F.unhex(F.md5(F.concat(F.length(role_text[0]).cast("string"), F.lit(":"), *role_text)))
    said = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.regexp_count(role_text[1], F.lit(WORD)).alias("words"))
    rows = turns.select(F.col(conv).alias("conv"), said.alias("said"))
    silent = ids.select(F.col(conv).alias("conv"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"))
    whole = rows.unionByName(silent).where("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
    columns = whole.select("conv", F.col("said.digest").alias("digests"), F.col("said.words").alias("words"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sums = [], []
            for digests, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                path, last, total, counts = [], ROOT, 0, []
                for digest, n in zip(digests, words):
                    last = blake2b(last + digest, digest_size=DIGEST_BYTES).digest()
                    total += n
                    path.append(last)
                    counts.append(total)
                paths.append(path)
                sums.append(counts)
            columns = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "path", "words"])

    kind = turns.schema[conv].dataType.simpleString()
    return columns.mapInArrow(chained, f"conv {kind}, path array<binary>, words array<long>")


def trie_nodes(paths: DataFrame, sums: list[str], batch_turns: int = BATCH_TURNS) -> DataFrame:
    """One row per distinct beginning of the paths, with its members' sums.

    ``paths`` has conv, path, words, ``start`` and the ``sums`` columns. A row has
    node, parent, depth, ``before`` (words before its last turn) and ``least``, the
    smallest member with its ``start``.
    """
    kind = paths.schema["conv"].dataType.simpleString()
    least = f"struct<conv:{kind},start:long>"
    schema = ", ".join(
        ["node binary", "parent binary", "depth long", "before long", f"least {least}", *(f"{name} long" for name in sums)]
    )

    def rows_of(trie: ZFastTrie, conv: pa.DataType) -> pa.RecordBatch:
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.struct([("conv", conv), ("start", pa.int64())])]
        types += [pa.int64()] * len(sums)
        columns = list(zip(*trie.expanded())) or [[] for _ in types]
        columns[4] = [{"conv": c, "start": s} for c, s in columns[4]]
        names = ["node", "parent", "depth", "before", "least", *sums]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, conv_type = ZFastTrie(len(sums)), None
        for batch in batches:
            conv_type = batch.schema.field(0).type
            convs, all_paths, words, starts, *values = (column.to_pylist() for column in batch.columns)
            for conv, path, counts, start, *own in zip(convs, all_paths, words, starts, *values):
                trie.insert(path, counts, (conv, start), own)
                if trie.turns > batch_turns:
                    yield rows_of(trie, conv_type)
                    trie = ZFastTrie(len(sums))
        if conv_type is not None:
            yield rows_of(trie, conv_type)

    partial = paths.select("conv", "path", "words", "start", *sums).mapInArrow(inserted, schema)
    return partial.groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.any_value("depth").alias("depth"),
        F.any_value("before").alias("before"),
        F.min("least").alias("least"),
        *[F.sum(name).alias(name) for name in sums],
    )


def conversation_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    batch_turns: int = BATCH_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and the node at which each conversation ends.

    Turns are put in order, null first; equal ones follow a hash of their content.
    A null role or text is empty, rows without a conversation id are left out.
    ``ids`` may name conversations without turns: they end at the root, which
    stands for no turn. Other columns are ignored. No rows give no nodes.

    Nodes have ``node`` and ``parent`` (digests), ``depth``, ``conv`` and
    ``parent_conv`` (smallest member of each), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, itself included) and ``saved_words``:
    the words in last turns that are not stored again for each further member,
    summed over the node and all below it. A conversation's path, 24 bytes a turn,
    is held in one task.
    """
    ids = turns.limit(0) if ids is None else ids
    paths = stored(conversation_paths(turns, ids, conv, turn, role, text), "paths")
    total = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0))
    counted = paths.withColumns({"start": F.lit(0).cast("long"), "n_convs": F.lit(1).cast("long"), "total": total})
    nodes = trie_nodes(counted, ["n_convs", "total"], batch_turns).withColumn("conv", F.col("least.conv")).drop("least")
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna({"n_children": 0})
    nodes = stored(nodes, "nodes")

    # A node belongs to its smallest member, and with it the rest of that member's path.
    # So each distinct turn and leaf counts for one conversation, and sums over members
    # are sums over the nodes below.
    owners = nodes.groupBy("conv").agg(
        F.min_by("before", "depth").alias("start"),
        F.max_by(F.col("n_children") == 0, "depth").cast("long").alias("n_leaves"),
    )
    owned = paths.join(owners, "conv").withColumn("own", total - F.col("start"))
    below = trie_nodes(owned, ["own", "n_leaves"], batch_turns).select("node", "least.start", "own", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    repeated = F.col("total") - F.col("n_convs") * F.col("before")
    distinct = F.col("own") - (F.col("before") - F.col("start"))
    columns = ["node", "parent", "depth", "conv", "parent_conv", "n_convs", "n_children", "n_leaves"]
    table = stored(nodes.join(below, "node"), "trie").join(parents, "parent", "left")
    ends = paths.select("conv", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"))
    return table.select(*columns, (repeated - distinct).alias("saved_words")), ends


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node within a batch by commas."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        runs = [(node, [conv for _, conv in run]) for node, run in groupby(rows, key=lambda row: row[0])]
        columns = [[node for node, _ in runs], [ids[0] for _, ids in runs], [",".join(map(str, ids)) for _, ids in runs]]
        types = [pa.binary(), batch.schema.field(1).type, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["node", "first", "ids"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the joined ids of each node, whose pieces follow one another."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], _DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": digest.hexdigest()}], _DIGESTS)


_DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def ends_sha256(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending and joined by commas.

    The ids are joined in ranges first, so those of a common conversation are
    spread over many tasks and only their text meets in one.
    """
    kind = ends.schema["conv"].dataType.simpleString()
    ranges = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    pieces = ranges.mapInArrow(_joined, f"node binary, first {kind}, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digested, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Report on all distinct beginnings of conversations, with a digest of those that end there."""
    nodes, ends = conversation_trie(turns, ids)
    nothing = sha256().hexdigest()
    return nodes.join(ends_sha256(ends), "node", "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
