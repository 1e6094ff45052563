"""Text quality from document statistics, scored by gradient-boosted trees.

The statistics are shares of character classes, word and line lengths, and repetition. Trees are
grown from histograms of binned statistics and stored as flat arrays, one row per tree, in which
the children of node ``i`` are ``2i + 1`` and ``2i + 2``; scoring walks all trees for all rows at
once with numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch, byte_runs, sums
from rollwatch.llm.common import fold, labelled_sample, read

SAMPLE_ROWS = 20_000
CUT_OFF = 0.3
SPACE, UPPER, LOWER, DIGIT, STOP, MARK, SYMBOL, OTHER = range(8)
CLASSES = np.full(256, SYMBOL, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[65:91], CLASSES[97:123], CLASSES[48:58], CLASSES[128:] = UPPER, LOWER, DIGIT, OTHER
CLASSES[[ord(c) for c in ".,;:'\""]] = STOP
CLASSES[[ord(c) for c in "!?"]] = MARK


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    size = np.diff(offsets)
    kind = CLASSES[data]
    columns = [np.log1p(size)]
    columns += [sums(kind == k, offsets) / np.maximum(size, 1) for k in range(8)]
    same = np.zeros(len(data), bool)
    same[1:] = (data[1:] == data[:-1]) & (kind[1:] >= STOP) & (kind[1:] < OTHER)
    columns.append(sums(same, offsets) / np.maximum(size, 1))
    columns.append(sums(data == ord("|"), offsets) / np.maximum(size, 1))
    words = []
    raw = data.tobytes()
    for start, end in zip(offsets[:-1], offsets[1:]):
        text = raw[start:end]
        found, lines = text.split(), text.split(b"\n")
        counts = Counter(found)
        n, unlike = max(len(found), 1), len(counts)
        words.append((len(found), (end - start) / n, unlike / n, max(counts.values(), default=0) / n,
                      len(set(lines)) / len(lines), (end - start) / len(lines), max(map(len, counts), default=0)))
    return np.column_stack([*columns, np.array(words, float).reshape(-1, 7)])


class BoostedTrees:
    """Gradient boosting on the logistic loss with histogram splits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1,
                 bins: int = 64, smoothing: float = 2.0, least: float = 3.0):
        self.depth = depth
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        inner = 2 ** depth - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.limit = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, 2 ** depth))
        if not len(y):
            return
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
        score = np.full(len(y), self.start)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                first, count = 2 ** level - 1, 2 ** level
                best = np.full(count, 1e-6)
                for f, limits in enumerate(edges):
                    if not len(limits):
                        continue
                    key = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(key, v, count * bins).reshape(count, bins).cumsum(axis=1)
                            for v in (gradient, curve))
                    gl, hl, gr, hr = g, h, g[:, -1:] - g, h[:, -1:] - h
                    gain = gl ** 2 / (hl + smoothing) + gr ** 2 / (hr + smoothing) - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                    gain[(hl < least * 0.1) | (hr < least * 0.1)] = 0
                    cut = gain[:, :len(limits)].argmax(axis=1)
                    won = gain[np.arange(count), cut]
                    better = won > best
                    best[better] = won[better]
                    self.feature[tree, first:first + count][better] = f
                    self.limit[tree, first:first + count][better] = limits[cut[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), self.feature[tree, node]] > self.limit[tree, node])
            leaf = node - inner
            g, h = (np.bincount(leaf, v, 2 ** depth) for v in (gradient, curve))
            self.value[tree] = rate * g / (h + smoothing)
            score += self.value[tree, leaf]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for first, end, data, offsets in byte_runs(rows.column("text")):
            yield pa.RecordBatch.from_arrays([rows.column("label")[first:end].cast(pa.int32()),
                                              pa.array(list(statistics(data, offsets)), pa.list_(pa.float64()))],
                                             names=["label", "x"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on at most ``sample_rows`` labelled documents; ``labels`` has ``doc_id, quality``."""
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = (sample.select("label", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(_describe, "label int, x array<double>").orderBy("x", "label").collect())
    y = np.array([r.label for r in rows], float)
    return BoostedTrees(np.array([r.x for r in rows], float) if rows else np.zeros((0, 1)), y)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``; others ignored).

    Null texts are scored as empty ones. A model without labelled rows gives 0.5.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, data, offsets in byte_runs(rows.column("text")):
                yield batch(schema, rows.column("doc_id")[first:end], model.score(statistics(data, offsets)))

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of the ``documents`` table; a fifth of the ids is held out of training."""
    docs = read(spark, path, "documents")
    held_out = fold("doc_id", 5) == 0
    model = train(docs, read(spark, path, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= CUT_OFF).cast("int").alias("predicted"))
