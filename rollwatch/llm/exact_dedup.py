"""Exact de-duplication with Patricia tries.

Texts meet in partitions dealt by byte length and content hash. The full bytes of all texts of a
partition go into one compressed radix trie: equal texts end in the same terminal node, which
holds the id of the copy that stays. Different texts with the same length and hash part inside
the trie, so the result never rests on a hash.

Two passes keep hot texts apart. Every input partition first builds a trie of its own and hands on
one carrier per distinct text, so a text with a billion copies reaches the second pass once per
input partition. When its trie holds more than ``memory_bytes`` of text, the first pass spills whole
subtrees as carriers; the second pass merges them like any others. In the second pass the rows
arrive sorted by length and hash, so a trie that has grown too large is complete up to the current
key and leaves memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwatch.llm.common import read, stored

MEMORY_BYTES = 128 << 20
BATCH_ROWS = 20_000
BATCH_BYTES = 8 << 20
NODE_BYTES = 600  # a terminal with its node, besides its text
FIRST_PASS = "grp long, doc_id long, copies long, text binary"
SECOND_PASS = "grp long, keep_id long, group_size long, text_sha256 string"


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, its terminal."""

    __slots__ = ("edge", "children", "terminal")

    def __init__(self, edge: bytes, terminal=None):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.terminal = terminal


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by doubling and halving slice comparisons."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    lo, hi = 0, n
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if a[lo:mid] == b[lo:mid]:
            lo = mid
        else:
            hi = mid
    return lo


class Trie:
    """A Patricia trie over byte strings; ``insert`` returns the terminal of a string."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, new_terminal) -> tuple[object, bool]:
        """The terminal at ``key`` and whether it is new (then made by ``new_terminal``)."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                leaf = Node(key[at:], new_terminal())
                node.children[key[at]] = leaf
                return leaf.terminal, True
            if not key.startswith(child.edge, at):
                shared = common_prefix(child.edge, key[at:at + len(child.edge)])
                middle = Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                middle.children[child.edge[0]] = child
                node.children[key[at]] = child = middle
            node, at = child, at + len(child.edge)
        if node.terminal is None:
            node.terminal = new_terminal()
            return node.terminal, True
        return node.terminal, False

    def terminals(self) -> Iterator[tuple[bytes, object]]:
        """Every string with its terminal."""
        edges, stack = [], [(0, self.root)]
        while stack:
            depth, node = stack.pop()
            edges[depth:] = [node.edge]
            if node.terminal is not None:
                yield b"".join(edges), node.terminal
            stack.extend((depth + 1, child) for child in node.children.values())

    def cut(self) -> Trie:
        """Take the oldest subtree below the root out of the trie (the empty string goes with it)."""
        part = Trie()
        part.root.terminal, self.root.terminal = self.root.terminal, None
        if self.root.children:
            first = next(iter(self.root.children))
            part.root.children[first] = self.root.children.pop(first)
        return part


class Owner:
    """Terminal value: the id that stays, the number of copies, the groups it stands for, the text's digest."""

    __slots__ = ("best", "copies", "groups", "digest")

    def __init__(self):
        self.best, self.copies, self.groups, self.digest = None, 0, [], None

    def add(self, doc_id, copies: int, largest: bool) -> None:
        self.copies += copies
        if doc_id is not None and (self.best is None or (doc_id > self.best) == largest):
            self.best = doc_id


class Rows:
    """Collects output rows and yields Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.size = schema, [], 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size
        if len(self.rows) >= BATCH_ROWS or self.size >= BATCH_BYTES:
            yield self.batch()

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in self.schema]
        self.rows, self.size = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)],
                                          schema=self.schema)


def first_pass(largest: bool, memory_bytes: int):
    """A task function: rows of one input partition to members and carriers."""
    schema = pa.schema([("grp", pa.int64()), ("doc_id", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_group = TaskContext.get().partitionId() << 33
        trie, held, out = Trie(), 0, Rows(schema)
        for batch in batches:
            texts = batch.column("text")
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = texts[i].as_py()
                owner, new = trie.insert(text, Owner)
                if new:
                    owner.groups.append(next_group)
                    next_group += 1
                    held += len(text) + NODE_BYTES
                owner.add(doc_id, 1, largest)
                yield from out.add((owner.groups[0], doc_id, None, None))
                while held > memory_bytes:
                    for spilled, owner in trie.cut().terminals():
                        held -= len(spilled) + NODE_BYTES
                        yield from out.add((owner.groups[0], owner.best, owner.copies, spilled), len(spilled))
        for text, owner in trie.terminals():
            yield from out.add((owner.groups[0], owner.best, owner.copies, text), len(text))
        yield out.batch()

    return run


def second_pass(largest: bool, memory_bytes: int):
    """A task function: carriers sorted by length and hash to the owner of each first-pass group."""
    schema = pa.schema([("grp", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                        ("text_sha256", pa.string())])

    def finished(out: Rows, owners: list[Owner]):
        for owner in owners:
            for group in owner.groups:
                yield from out.add((group, owner.best, owner.copies, owner.digest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trie, owners, held, out = None, Trie(), [], 0, Rows(schema)
        for batch in batches:
            groups, ids, copies, lengths, hashes = (
                batch.column(n).to_pylist() for n in ("grp", "doc_id", "copies", "length", "hash"))
            texts = batch.column("text")
            for i, key in enumerate(zip(lengths, hashes)):
                if key != current and held > memory_bytes:
                    yield from finished(out, owners)
                    trie, owners, held = Trie(), [], 0
                current, text = key, texts[i].as_py()
                owner, new = trie.insert(text, Owner)
                if new:
                    owner.digest = hashlib.sha256(text).hexdigest()
                    owners.append(owner)
                    held += len(text) + NODE_BYTES
                owner.add(ids[i], copies[i], largest)
                owner.groups.append(groups[i])
        yield from finished(out, owners)
        yield out.batch()

    return run


def duplicate_owners(docs: DataFrame, keep: str = "smallest", memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Texts are equal
    when their UTF-8 bytes are; a null text counts as empty. Of equal texts the one with the
    ``keep`` ("smallest" or "largest") id stays. A null id never wins over another id; rows that
    repeat both id and text all carry ``kept`` = true. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = stored(texts.mapInArrow(first_pass(largest, memory_bytes), FIRST_PASS), "dedup-first-pass")
    carriers = rows.where("copies is not null").select("*", F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"))
    owners = (carriers.repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(second_pass(largest, memory_bytes), SECOND_PASS))
    return (rows.where("copies is null").select("grp", "doc_id").join(owners, "grp")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of every set of equal texts, all columns kept.

    The join with the owners and the search for repeated rows share one shuffle of the texts.
    """
    keys = ["digest", "id", "no_id"]
    by_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")
    owners = duplicate_owners(docs, keep).where("kept").select(F.col("text_sha256").alias("digest"), *by_id).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"), *by_id)
    repeats = Window.partitionBy(*keys).orderBy(F.lit(1))
    return (rows.join(owners, keys, "left_semi").withColumn("repeat", F.row_number().over(repeats))
            .where("repeat = 1").select("row.*"))


def document_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table; the newest copy (largest id) stays."""
    return duplicate_owners(read(spark, path, "documents"), keep="largest")
