"""Shared beginnings of conversations as a prefix tree over the whole corpus.

Turns are dictionary-encoded, so a conversation is a sequence of numbers.  Equal conversations
are merged, the rest is dealt out in order to range shards, and each stretch of a shard becomes
a ternary search tree: a node holds one turn, its middle branch what follows that turn, and its
outer branches the smaller and larger turns at the same place.  Inserting medians first keeps
those balanced.  Nodes that neighbouring trees may share lie on the paths of a tree's first and
last conversation only.  These carry a name, by which their figures are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.sequences import pieces
from listingflow.operators.keys import number_rows
from listingflow.session import write_table

TREE_TURNS = 200_000
# Ids of equal conversations travel in lists of at most this many.
MEMBER_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"
_NO_MEMBERS = hashlib.sha256().hexdigest()

_NODES = pa.schema([
    ("name", pa.binary()), ("parent_name", pa.binary()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("first", pa.list_(pa.int64())),
    ("words", pa.list_(pa.int64())), ("last", pa.list_(pa.int64()))])
_NODES_SQL = ("name binary, parent_name binary, parent_conv_id long, depth long, conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first array<long>, "
              "words array<long>, last array<long>")
_SHARED = "name binary, n_children long, n_leaves long, saved_tokens long"


def _names(turns: list[int]) -> Iterator[bytes]:
    """A name for every beginning of a conversation, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    yield digest.digest()
    for turn in turns:
        digest.update(turn.to_bytes(8, "little"))
        yield digest.digest()


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before the rest of it."""
    stretches = [(0, n)]
    for low, high in stretches:
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Conversations by their turns; node 0 is the empty beginning."""

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.less, self.next, self.more = [0], [0], [0]
        self.conv_id, self.n_convs, self.ends = [None], [0], [None]

    def _add(self, parent: int, turn: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.less, 0), (self.next, 0), (self.more, 0),
                              (self.conv_id, None), (self.n_convs, 0), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def _follow(self, at: int, turn: int, words: int) -> int:
        """The node of ``turn`` after node ``at``, added if it is new."""
        branch, node = self.next, at
        while branch[node]:
            node = branch[node]
            if self.turn[node] == turn:
                return node
            branch = self.less if turn < self.turn[node] else self.more
        branch[node] = self._add(at, turn, words)
        return branch[node]

    def insert(self, turns: list[int], words: list[int], conv_id: int, n_convs: int, ends: str) -> None:
        """Add ``n_convs`` equal conversations, ``conv_id`` the smallest of them."""
        at = 0
        for turn, n in [(None, 0), *zip(turns, words)]:
            at = at if turn is None else self._follow(at, turn, n)
            self.n_convs[at] += n_convs
            if self.conv_id[at] is None or conv_id < self.conv_id[at]:
                self.conv_id[at] = conv_id
        self.ends[at] = ends

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a conversation's beginnings."""
        nodes = [0]
        for turn in turns:
            nodes.append(self._follow(nodes[-1], turn, 0))
        return nodes

    def totals(self) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved words of every node's subtree, without recursion."""
        size = len(self.turn)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        # What follows a turn was added after it, so this order meets it first.
        for node in range(size - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.n_convs[node] - 1) * self.words[node]
            if node:
                up = self.parent[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        return children, leaves, saved


def _grow(rows: list[list]) -> Iterator[pa.RecordBatch]:
    """The nodes of some conversations in order, and one row with the first and last of them."""
    tree = TernaryTree()
    for i in _medians(len(rows)):
        turns, words, conv_id, n_convs, ends = rows[i]
        tree.insert(turns, words, conv_id, n_convs, ends.hexdigest())
    names = {}
    for turns in (rows[0][0], rows[-1][0]):
        names.update(zip(tree.path(turns), _names(turns)))
    children, leaves, saved = tree.totals()
    up, n = tree.parent, len(tree.turn)
    none = [None] * n
    columns = [[names.get(i) for i in range(n)], [names.get(p) for p in up],
               [None if p < 0 or p in names else tree.conv_id[p] for p in up], tree.depth, tree.conv_id, tree.n_convs,
               children, leaves, saved, tree.ends, none, none, none]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)
    yield pa.RecordBatch.from_pylist([{"first": rows[0][0], "words": rows[0][1], "last": rows[-1][0]}], schema=_NODES)


def _trees(tree_turns: int):
    """Trees over conversations that come in order, equal ones in lists of ascending ids."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for piece in pieces(batches, "members"):
            for turns, words, conv_id, n_convs, members in zip(*(piece.column(c).to_pylist() for c in (
                    "turns", "words", "conv_id", "n_convs", "members"))):
                if rows and rows[-1][0] == turns:
                    rows[-1][3] += n_convs
                    rows[-1][4].update(b"," + members.encode())
                    continue
                if size >= tree_turns:
                    yield from _grow(rows)
                    rows, size = [], 0
                rows.append([turns, words, conv_id, n_convs, hashlib.sha256(members.encode())])
                size += len(turns) + 1
        if rows:
            yield from _grow(rows)
    return trees


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the figures of two neighbouring trees count twice or miss, by shared node.

    Each tree leaves one conversation's words out of a shared turn, though only one should.  A
    shared node counts as a child in both, and a conversation that ends the first tree counts as
    a leaf there, though the second goes on with it.
    """
    for batch in batches:
        for row in batch.to_pylist():
            shared = 0
            for a, b in zip(row["before"], row["first"]):
                if a != b:
                    break
                shared += 1
            names = [name for name, _ in zip(_names(row["first"]), range(shared + 1))]
            saved, below = [], 0
            for words in reversed([0, *row["words"][:shared]]):
                below += words
                saved.append(below)
            ended = -int(shared == len(row["before"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array([-1] * shared + [0], pa.int64()),
                 pa.array([ended] * (shared + 1), pa.int64()), pa.array(saved[::-1], pa.int64())],
                ["name", "n_children", "n_leaves", "saved_tokens"])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, words): the numbered turns of each conversation and their words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    said = write_table(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("at"),
        F.unhex(F.sha2(whole, 256)).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    numbered = said.select("conv_id", "at", "digest").join(
        number_rows(said.select("digest", "words").distinct(), "turn"), "digest")
    one = F.struct(F.col("at").isNotNull().alias("placed"), "at", "turn", "words")
    rows = numbered.select("conv_id", one.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.col("said.turn").alias("turns"), F.col("said.words").alias("words"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, named by its smallest ``conv_id`` and its ``depth``.

    ``turns`` holds conv_id, turn, role and text.  Turns follow their number, null first; turns
    that share one follow in an order that depends on their content alone.  A null role or text
    is empty, repeated rows are repeated turns, rows without ``conv_id`` are left out, and other
    columns are ignored.  ``conversations`` may name conversations that count though they have no
    turn.  An empty table has no node, not even the root.

    Returns parent_conv_id (null for the root), n_convs (conversations that begin so), n_children,
    n_leaves and saved_tokens of the node's subtree (words that need not be stored or read again
    if shared turns are kept once), and ends_sha256 (a digest of the ids that end at the node).
    One conversation's turn numbers, 8 bytes each, are one value of a row.  ``tree_turns`` bounds
    the turns that one tree holds in memory, save for a single longer conversation.
    """
    members = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    equal = _sequences(turns, conversations).groupBy("turns", F.shiftright("conv_id", MEMBER_BITS).alias("part")).agg(
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.array_join(members, ",").alias("members"))
    found = write_table(equal.repartitionByRange("turns").sortWithinPartitions("turns", "part").mapInArrow(
        _trees(tree_turns), _NODES_SQL), "conversation-nodes")

    figures = ["n_children", "n_leaves", "saved_tokens"]
    neighbours = found.filter("first is not null").select(
        "first", "words", F.lag("last").over(Window.orderBy("first")).alias("before"))
    overlaps = neighbours.filter("before is not null").mapInArrow(_overlaps, _SHARED)
    nodes = found.filter("first is null").drop("first", "words", "last")
    shared = write_table(
        nodes.filter("name is not null").unionByName(overlaps, allowMissingColumns=True).groupBy("name").agg(
            F.max("parent_name").alias("parent_name"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), *[F.sum(c).alias(c) for c in figures],
            F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", *figures,
               F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256")]
    parents = shared.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.filter("name is null and parent_name is not null").drop("parent_conv_id", "name").unionByName(
        shared.filter("parent_name is not null").drop("name"))
    return (nodes.filter("name is null and parent_name is null").select(*columns)
            .unionByName(below.join(parents, "parent_name").select(*columns))
            .unionByName(shared.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)))
