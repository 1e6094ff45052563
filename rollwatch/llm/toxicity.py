"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet a single sentence makes a document toxic. Each sentence
gets a probability from its words and their beginnings (which inflected and compound forms
share), and the document's is their noisy-or: one minus the chance
that no sentence is toxic. Training this against document labels teaches the word weights which
sentences are to blame, and scoring returns those sentences with their positions.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch
from rollwatch.llm.common import fold, labelled_sample, read

SAMPLE_ROWS = 6000
VOCABULARY = 4000
MEMO_WORDS = 200_000
CUT_OFF = 0.3
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def pieces(word: str) -> list[str]:
    """The word itself, and its first three to seven letters marked as a beginning."""
    return [word, *(word[:n] + "-" for n in range(3, min(len(word), 7) + 1))]


class ToxicityModel:
    """Word weights and a bias for sentences, fitted to document labels by noisy-or."""

    def __init__(self, texts: list[str], labels: np.ndarray, steps: int = 400, decay: float = 2e-4):
        docs = [[set(WORD.findall(s)) for s in SENTENCE.findall(t.lower())] for t in texts]
        seen, toxic = Counter(), Counter()
        for sentences, label in zip(docs, labels):
            held = {p for w in set().union(*sentences) for p in pieces(w)}
            seen.update(held)
            if label:
                toxic.update(held)
        share = max(labels.mean(), 1e-9) if len(labels) else 1.0
        # How far a piece's toxic documents exceed what its frequency alone would give.
        lift = {w: (toxic[w] - n * share) / (n * share + 1) ** 0.5 for w, n in seen.items() if n > 2}
        names = sorted(lift, key=lambda w: (-abs(lift[w]), w))[:VOCABULARY]
        index = {w: i for i, w in enumerate(names)}
        flat = array("i"), array("i")
        for n, words in enumerate(s for d in docs for s in d):
            held = [index[p] for w in words for p in pieces(w) if p in index]
            flat[0].extend([n] * len(held))
            flat[1].extend(held)
        sentence, word = (np.array(x, np.int64) for x in flat)
        owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        weights, self.bias = np.zeros(len(names)), -6.0
        if len(owner) and 0 < labels.sum():
            weights, self.bias = self._fit(weights, sentence, word, owner, labels, steps, decay)
        self.weights = dict(zip(names, weights.tolist()))
        self.known: dict[str, float] = {}

    def _fit(self, weights, sentence, word, owner, labels, steps, decay):
        """Adam on the mean log-loss of the documents."""
        theta = np.append(weights, self.bias)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        positive = labels > 0
        for step in range(1, steps + 1):
            z = np.bincount(sentence, theta[word], len(owner)) + theta[-1]
            clean = np.logaddexp(0, z)  # minus the log of a sentence's chance to be clean
            total = np.bincount(owner, clean, len(labels))
            pull = np.where(positive, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / len(labels)
            dz = pull[owner] / (1 + np.exp(-z))
            gradient = np.append(np.bincount(word, dz[sentence], len(theta) - 1) + decay * theta[:-1], dz.sum())
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            theta = theta - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return theta[:-1], float(theta[-1])

    def weight(self, word: str) -> float:
        """Sum of the weights of a word's pieces, remembered for a bounded number of words."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= MEMO_WORDS:
                self.known.clear()
            value = self.known[word] = sum(self.weights.get(p, 0.0) for p in pieces(word))
        return value

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's probability and its toxic sentences, with code point positions."""
        clean, found = 0.0, []
        for match in SENTENCE.finditer(text):
            z = self.bias + sum(map(self.weight, set(WORD.findall(match[0].lower()))))
            if z > -30:
                loss = np.log1p(np.exp(z)) if z < 30 else z
                clean += loss
                if loss > 0.35:  # a probability of 0.3
                    found.append({"start": match.start(), "end": match.end(), "score": float(-np.expm1(-loss))})
        return float(-np.expm1(-clean)), found


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents; ``labels`` has ``doc_id, toxic``."""
    rows = sorted((r.text or "", r.label) for r in
                  labelled_sample(docs, labels, "toxic", sample_rows).select("text", "label").collect())
    return ToxicityModel([r[0] for r in rows], np.array([r[1] for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``docs`` (``doc_id, text``; others ignored).

    ``sentences`` lists start, end and score of each sentence that is toxic by itself. Null and
    empty texts score 0 and list nothing.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("sentences", spans)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scored = [model.score(t.as_py() or "") for t in rows.column("text")]
            yield batch(schema, rows.column("doc_id"), [s[0] for s in scored], [s[1] for s in scored])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, sentences array<struct<start:long,end:long,score:double>>")


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of the ``documents`` table; a quarter of the ids is held out of training."""
    docs = read(spark, path, "documents")
    held_out = fold("doc_id", 4) == 2
    model = train(docs, read(spark, path, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= CUT_OFF).cast("int").alias("predicted"), "sentences")
