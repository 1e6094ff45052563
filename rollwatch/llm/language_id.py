"""Language identification in two steps: the family first, then the language within it.

A text is described by the frequencies of its hashed letter trigrams. One linear support vector
machine per family separates it from the others; inside a family, one machine for each pair of
languages votes. The machines are trained here from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch, byte_runs
from rollwatch.llm.common import fold, read

# Languages by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sr"),
}
UNKNOWN = "und"
SAMPLE_ROWS = 6000
BUCKETS = 2048
LETTER = re.compile(r"[^\W\d_]")

# Letters in lower case, bytes of other scripts as they are, all else a space.
CLASSES = np.full(256, 32, np.uint32)
CLASSES[128:] = np.arange(128, 256)
CLASSES[97:123] = CLASSES[65:91] = np.arange(97, 123)


def trigram_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of hashed trigram frequencies, one row of unit length per text."""
    rows = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    if len(data) < 3:
        return rows
    c = CLASSES[data]
    code = c[:-2] << 16 | c[1:-1] << 8 | c[2:]
    bucket = (code * np.uint32(2654435761) >> np.uint32(21)).astype(np.int32) % (BUCKETS - 1) + 1
    bucket[(c[1:-1] == 32) & ((c[:-2] == 32) | (c[2:] == 32))] = 0
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end - start > 2:
            rows[i] = np.bincount(bucket[start:end - 2], minlength=BUCKETS)
    rows[:, 0] = 0
    total = rows.sum(axis=1, keepdims=True)
    return np.sqrt(rows / np.maximum(total, 1))


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 20.0, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; ``y`` is +1 or -1.

    Both classes weigh the same. Minimised by accelerated gradient descent.
    """
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead, rate = w.copy(), 1 / (1 + 4 * cost)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * weight * y
        gradient = np.append(ahead[:-1] - 2 * cost * (slack @ x), -2 * cost * slack.sum())
        new = (ahead - rate * gradient).astype(np.float32)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w


class LanguageModel:
    """Family machines, and pairwise machines within each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, families: dict = FAMILIES):
        home = {name: family for family, names in families.items() for name in names}
        self.languages = sorted(set(languages))
        family = np.array([home.get(x, x) for x in languages])
        self.members = {f: [x for x in self.languages if home.get(x, x) == f] for f in sorted(set(family))}
        one_against = lambda is_in: support_vector_machine(x, np.where(is_in, 1, -1).astype(np.float32))
        self.family_weights = np.stack([one_against(family == f) for f in self.members]) \
            if len(self.members) > 1 else np.zeros((len(self.members), x.shape[1] + 1), np.float32)
        self.pairs = {}
        for names in self.members.values():
            for a, b in combinations(names, 2):
                mine = (languages == a) | (languages == b)
                self.pairs[a, b] = support_vector_machine(x[mine], np.where(languages[mine] == a, 1, -1)
                                                          .astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of every row."""
        names, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if not self.languages or not len(x):
            return names, score
        margin = lambda w: x @ w[..., :-1].T + w[..., -1]
        family = np.exp(4 * np.clip(margin(self.family_weights), -10, 10))
        family /= family.sum(axis=1, keepdims=True)
        best = family.argmax(axis=1)
        for i, members in enumerate(self.members.values()):
            mine = np.flatnonzero(best == i)
            votes, least = np.zeros((len(mine), len(members))), np.ones((len(mine), len(members)))
            for (j, a), (k, b) in combinations(enumerate(members), 2):
                p = 1 / (1 + np.exp(-4 * np.clip(margin(self.pairs[a, b])[mine], -10, 10)))
                votes[:, j] += (p >= 0.5) + 1e-3 * p
                votes[:, k] += (p < 0.5) + 1e-3 * (1 - p)
                least[:, j] = np.minimum(least[:, j], p)
                least[:, k] = np.minimum(least[:, k], 1 - p)
            won = votes.argmax(axis=1)
            names[mine] = np.array(members, object)[won]
            score[mine] = family[mine, i] * least[np.arange(len(mine)), won]
        return names, score


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for first, end, data, offsets in byte_runs(rows.column("text")):
            x = trigram_frequencies(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang")[first:end], pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())], names=["lang", "x"])


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, families: dict = FAMILIES) -> LanguageModel:
    """Fit on at most ``sample_rows`` rows with ``text`` and ``lang``, chosen by a hash of the id."""
    ids = docs.where("lang is not null and text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = F.broadcast(ids.limit(sample_rows).distinct())
    rows = (docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").join(chosen, "doc_id")
            .select("lang", "text").mapInArrow(_describe, "lang string, x binary").orderBy("lang", "x").collect())
    languages = np.array([r.lang for r in rows], object)
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for i in range(len(rows)):  # half-precision rows are let go one by one, to spare the driver
        x[i] = np.frombuffer(rows[i].x, np.float16)
        rows[i] = None
    return LanguageModel(x, languages, families)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``; others ignored).

    A text that is null or holds no letter is ``und`` with score 0; so is every text when the
    model saw no language.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, data, offsets in byte_runs(rows.column("text")):
                names, score = model.predict(trigram_frequencies(data, offsets))
                for i, text in enumerate(rows.column("text")[first:end]):
                    if not LETTER.search(text.as_py()):
                        names[i], score[i] = UNKNOWN, 0.0
                yield batch(schema, rows.column("doc_id")[first:end], names, score)

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts in no known language: null, empty or without a letter.

    A model that saw no language knows none to tell apart; the same texts go then.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = predict_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("known")).distinct()
    return docs.join(known, docs["doc_id"].eqNullSafe(known["known"]), "left_semi")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Languages of the ``documents`` table; a quarter of the ids is held out of training."""
    docs = read(spark, path, "documents")
    held_out = fold("doc_id", 4) == 2
    return predict_languages(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
