"""Product-quantisation codes of vectors, with codebooks learned by Lloyd's rounds on cover trees.

Vectors are cut into equal parts, and each part is replaced by the nearest entry of its codebook.
Blocks of vectors become cover trees once, one per part: a node's points lie within its radius,
and its children cover them with half that radius. The points of a subtree are neighbours in the
tree's order, so running sums give the sum of any subtree at once. In every round a subtree whose
centre is closer to one entry than to any other by more than twice its radius goes to that entry as a
whole (triangle inequality); only the others descend, down to exact comparisons of single points.
All arithmetic is on integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch
from rollwatch.llm.common import read, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
BLOCK = 8192  # vectors in one set of trees
LEAF = 8  # points that are compared one by one without a further level
LARGEST = 2 ** 27  # scaled components saturate here, so that no sum of squares leaves 64 bits
AT_ONCE = 1 << 12


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``first`` up to its ``last``, which is left out."""
    size = last - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the points in the rows of ``a`` and ``b``."""
    return sum((a[:, i] - b[:, i]) ** 2 for i in range(a.shape[1]))


def to_entries(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distances of points to all entries of their parts, a row for each point."""
    away = np.zeros((len(points), books.shape[1]), np.int64)
    for i in range(books.shape[2]):
        step = np.ascontiguousarray(books[:, :, i])[part]
        step -= points[:, i, None]
        step *= step
        away += step
    return away


@dataclass
class Trees:
    """The cover trees of a block, one per part, in shared arrays.

    ``points`` are the distinct points in tree order with ``weight`` copies each; vector ``i`` is
    at ``place[i, part]``. Each node has its part, its points from ``first`` to ``last``, of which the
    first is its centre, its squared radius and its children, also from first to last. The first
    nodes are the roots.
    """

    points: np.ndarray
    weight: np.ndarray
    place: np.ndarray
    nodes: np.ndarray  # part, first, last, radius, first child, last child

    FIELDS = ("points", "weight", "place", "nodes")

    @classmethod
    def grown(cls, vectors: np.ndarray, parts: int) -> Trees:
        """Trees of ``vectors``, one vector of whole numbers per row."""
        width = vectors.shape[1] // parts
        rows = np.column_stack((np.tile(np.arange(parts), len(vectors)), vectors.reshape(-1, width)))
        order = np.lexsort(rows.T[::-1])
        new = np.append(True, (np.diff(rows[order], axis=0) != 0).any(axis=1))
        distinct = rows[order[new]]
        where = np.empty(len(rows), np.int64)
        where[order] = np.cumsum(new) - 1
        tree_order, nodes = cls._split(distinct[:, 1:], np.searchsorted(distinct[:, 0], np.arange(parts + 1)))
        back = np.empty(len(distinct), np.int64)
        back[tree_order] = np.arange(len(distinct))
        return cls(distinct[tree_order, 1:], np.bincount(where, minlength=len(distinct))[tree_order],
                   back[where].reshape(-1, parts), nodes)

    @staticmethod
    def _split(points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tree order of ``points`` and the nodes; part ``i`` lies between two ``edges``.

        All nodes of a level are split at once: the first point that is not yet covered becomes a
        child's centre and takes the uncovered points within half the node's radius.
        """
        order, parts = np.arange(len(points)), np.arange(len(edges) - 1)
        radius = np.maximum.reduceat(squares(points, np.repeat(points[edges[:-1]], np.diff(edges), axis=0)), edges[:-1])
        level = np.column_stack((parts, edges[:-1], edges[1:], radius, parts * 0, parts * 0))
        nodes, made = [level], len(level)
        while True:
            split = np.flatnonzero((level[:, 2] - level[:, 1] > LEAF) & (level[:, 3] > 0))
            if not len(split):
                return order, np.concatenate(nodes)
            first, last, radius = level[split, 1], level[split, 2], level[split, 3]
            at, owner = ranges(first, last), np.repeat(np.arange(len(split)), last - first)
            own, child, distance = points[order[at]], np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            open_, turn = np.arange(len(at)), 0
            while len(open_):
                starts = np.flatnonzero(np.diff(owner[open_], prepend=-1))
                centre = np.repeat(open_[starts], np.diff(starts, append=len(open_)))
                away = squares(own[open_], own[centre])
                near = 4 * away <= radius[owner[open_]]
                child[open_[near]], distance[open_[near]] = turn, away[near]
                open_, turn = open_[~near], turn + 1
            sort = np.lexsort((child, owner))
            order[at] = order[at][sort]
            owner, child, distance = owner[sort], child[sort], distance[sort]
            starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
            count = np.bincount(owner[starts], minlength=len(split))
            level[split, 5] = made + np.cumsum(count)
            level[split, 4] = level[split, 5] - count
            sizes = np.diff(starts, append=len(at))
            level = np.column_stack((level[split[owner[starts]], 0], at[starts], at[starts] + sizes,
                                     np.maximum.reduceat(distance, starts), starts * 0, starts * 0))
            nodes.append(level)
            made += len(level)

    def nearest(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points, from first to last, with the nearest entry of each run.

        ``books`` has the entries of every part; of equally near entries the first counts.
        """
        found, single = [], []
        todo = np.arange(books.shape[0])
        while len(todo):
            deeper = []
            for i in range(0, len(todo), AT_ONCE):
                part, first, last, radius, child, last_child = self.nodes[todo[i:i + AT_ONCE]].T
                away = to_entries(self.points[first], part, books)
                entry = away.argmin(axis=1)
                best = np.sqrt(away[np.arange(len(away)), entry])
                away[np.arange(len(away)), entry] = np.iinfo(np.int64).max
                # The margin is far above the rounding error of the square roots.
                clear = (best + 2 * np.sqrt(radius)) * (1 + 1e-9) < np.sqrt(away.min(axis=1))
                clear |= radius == 0
                found.append((first[clear], last[clear], entry[clear]))
                inner = ~clear & (last_child > 0)
                deeper.append(ranges(child[inner], last_child[inner]))
                leaf = ~clear & (last_child == 0)
                single.append((ranges(first[leaf], last[leaf]), np.repeat(part[leaf], (last - first)[leaf])))
            todo = np.concatenate(deeper)
        at, part = (np.concatenate(c) for c in zip(*single))
        for i in range(0, len(at), AT_ONCE):
            some = at[i:i + AT_ONCE]
            found.append((some, some + 1, to_entries(self.points[some], part[i:i + AT_ONCE], books).argmin(axis=1)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def sums(self, books: np.ndarray) -> np.ndarray:
        """For every part and entry: the number of vectors it is nearest to, and their sum."""
        first, last, entry = self.nearest(books)
        running = np.zeros((len(self.points) + 1, self.points.shape[1] + 1), np.int64)
        np.cumsum(np.column_stack((self.weight, self.points * self.weight[:, None])), axis=0, out=running[1:])
        roots = self.nodes[:books.shape[0], 1]
        part = np.searchsorted(roots, first, "right") - 1
        total = np.zeros((*books.shape[:2], running.shape[1]), np.int64)
        np.add.at(total, (part, entry), running[last] - running[first])
        return total

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of every vector, and its squared distance to them."""
        first, last, entry = self.nearest(books)
        of_point = np.empty(len(self.points), np.int64)
        of_point[ranges(first, last)] = np.repeat(entry, last - first)
        part = np.repeat(np.arange(books.shape[0]), np.diff(self.nodes[:books.shape[0], 1], append=len(self.points)))
        away = squares(self.points, books[part, of_point])
        return of_point[self.place], away[self.place].sum(axis=1)

    def packed(self) -> list[bytes]:
        """The arrays as bytes; radii may need 64 bits."""
        return [getattr(self, f).astype("<i8" if f == "nodes" else "<i4").tobytes() for f in self.FIELDS]

    @classmethod
    def unpacked(cls, data: list[bytes], width: int, parts: int) -> Trees:
        shapes = {"points": (-1, width), "weight": (-1,), "place": (-1, parts), "nodes": (-1, 6)}
        return cls(*(np.frombuffer(d, "<i8" if f == "nodes" else "<i4").astype(np.int64).reshape(shapes[f])
                     for f, d in zip(cls.FIELDS, data)))


def scaled(values: np.ndarray, length: int, parts: int) -> np.ndarray:
    """Whole numbers of components, one vector per row, filled with zeros up to equal parts."""
    whole = np.floor(np.clip(values.astype(np.float64) * SCALE, -LARGEST, LARGEST)).astype(np.int64).reshape(-1, length)
    return np.pad(whole, ((0, 0), (0, -length % parts)))


def grown_trees(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of trees from ``vec_id, label, vector``, with the ids and labels of their vectors."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string()))] + [(f, pa.binary()) for f in Trees.FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, BLOCK):
                block = rows.slice(i, BLOCK)
                trees = Trees.grown(scaled(block.column("vector").flatten().to_numpy(), length, parts), parts)
                yield batch(schema, [block.column("vec_id").to_pylist()], [block.column("label").to_pylist()],
                            *([data] for data in trees.packed()))

    return vectors.mapInArrow(run, "ids array<long>, labels array<string>, " + ", ".join(f"{f} binary" for f in Trees.FIELDS))


def each_tree(rows: pa.RecordBatch, width: int, parts: int) -> Iterator[tuple[int, Trees]]:
    for i in range(rows.num_rows):
        yield i, Trees.unpacked([rows.column(f)[i].as_buffer() for f in Trees.FIELDS], width, parts)


def improved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the mean, rounded down, of the vectors it is nearest to."""
    schema = pa.schema([("place", pa.int32()), ("total", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows in batches:
            for _, block in each_tree(rows, books.shape[2], books.shape[0]):
                total += block.sums(books)
        if not isinstance(total, int):
            yield batch(schema, np.arange(total.size), total.reshape(-1))

    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for place, total in trees.select(*Trees.FIELDS).mapInArrow(run, "place int, total long").groupBy("place").agg(F.sum("total")).collect():
        sums.reshape(-1)[place] = total
    count = sums[..., :1]
    return np.where(count > 0, sums[..., 1:] // np.maximum(count, 1), books)


def coded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i, block in each_tree(rows, books.shape[2], books.shape[0]):
                codes, error = block.codes(books)
                yield batch(schema, rows.column("ids")[i].values, rows.column("labels")[i].values,
                            [c.tobytes().hex() for c in codes.astype(np.uint8)], error)

    return trees.mapInArrow(run, "vec_id long, label string, code string, error long")


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every complete vector.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. Rows whose vector is
    null or empty, holds a null, NaN or infinite component, or differs in length from the one with
    the smallest id are left out. Components become whole 256ths, rounded down, and saturate at
    2^27. Codebooks of up to 256 ``entries`` start from the vectors with the smallest ids (null ids
    come last). ``code`` has two hex digits per part, ``error`` is the squared distance to the coded vector and
    ``label_error`` its sum over the rows of the same label, nulls together. An empty table gives
    an empty result.
    """
    whole = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                            F.col("embedding").cast("array<double>").alias("vector"))
             .where((F.size("vector") > 0) & F.expr("forall(vector, x -> x is not null and abs(x) < double('infinity'))")))
    order = F.col("vec_id").asc_nulls_last(), "vector"
    start = whole.orderBy(*order).select("vector").first()
    length = len(start.vector) if start else parts
    whole = whole.where(F.size("vector") == length)
    seeds = np.array([r.vector for r in whole.orderBy(*order).select("vector").limit(entries).collect()], np.float64)
    books = scaled(seeds, length, parts)
    books = books.reshape(len(books), parts, books.shape[1] // parts).transpose(1, 0, 2)
    trees = stored(grown_trees(whole, length, parts), "vector-trees")
    for _ in range(rounds if len(seeds) else 0):
        books = improved(trees, books)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    codes = stored(coded(trees, books), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, path: str) -> DataFrame:
    """Codes of the ``embeddings`` table: 16 parts with codebooks of 64 entries."""
    return vector_codes(read(spark, path, "embeddings"))
