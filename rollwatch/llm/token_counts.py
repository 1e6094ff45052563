"""Token counts of whole texts by rank-synchronous merging, without building the tokens.

A SentencePiece BPE model joins the two neighbouring symbols whose union is its best-ranked piece,
over and over. No piece ever reaches over certain places, such as the one before a blank, so a text is
cut there and every distinct part ("unit") is counted once per worker. The new units of a batch lie one after the
other in numpy arrays; each step joins the best pair of every unit at the same time, and the
symbols that survive are counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollwatch.llm.arrays import batch, byte_runs, sums
from rollwatch.llm.common import read

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
MEMO_UNITS = 600_000
MEMO_BYTES = 64  # longer units are counted anew
LONG_UNIT = 512  # symbols; longer units are merged one pair at a time from a queue
NEVER = np.int32(2 ** 31 - 1)
BLANK = "▁"  # stands for a blank in the pieces


class PieceCounter:
    """Counts the tokens of texts with the pieces and scores of a BPE model with byte fallback."""

    def __init__(self, scores: dict[str, float]):
        pieces = {p.replace(BLANK, " "): s for p, s in scores.items()}
        symbols = sorted(pieces.keys() | {c for p in pieces for c in p})
        ids = {s: i for i, s in enumerate(symbols)}
        # Four more symbols stand for all other characters, by their number of bytes.
        self.size = len(symbols) + 4
        self.cost = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [1, 2, 3, 4], np.int64)
        self.symbol = np.repeat(np.arange(self.size - 4, self.size, dtype=np.int32), [0x80, 0x780, 0xF800, 0x100000])
        for s in symbols:
            if len(s) == 1:
                self.symbol[ord(s)] = ids[s]
        place = {s: i for i, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted((ids[p[:i]] * self.size + ids[p[i:]], place[s], ids[p])
                       for p, s in pieces.items() for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids)
        self.keys, self.ranks, self.made = (np.array(c, t) for c, t in zip(
            zip(*pairs) if pairs else ([-1], [NEVER], [0]), (np.int64, np.int32, np.int32)))
        self.cuts = self._cuts(pieces)
        self.known: dict[bytes, int] = {}
        self.queue_pairs: dict[int, tuple[int, int]] = {}

    @staticmethod
    def _cuts(pieces) -> np.ndarray:
        """Whether a text may be cut between two bytes: by ``256 * before + after``."""
        cuts = np.ones((256, 256), bool)
        cuts[:, 0x80:0xC0] = False  # inside a character
        for piece in pieces:
            letters = [c.encode() for c in piece]
            for a, b in zip(letters, letters[1:]):
                cuts[a[-1], b[0]] = False
        return cuts.reshape(-1)

    def joins(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of the piece that each pair of symbols makes; ``NEVER`` without one."""
        key = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), self.made[at]

    def merged(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each unit; ``symbols`` holds the units of ``lengths`` one after the other."""
        tokens = np.zeros(len(lengths), np.int64)
        unit = np.repeat(np.arange(len(lengths)), lengths)
        rank, made = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int32)
        changed = np.arange(len(symbols))
        while len(symbols):
            inner = changed[(changed >= 0) & (changed + 1 < len(symbols))]
            rank[changed[changed >= 0]] = NEVER
            inner = inner[unit[inner] == unit[inner + 1]]
            rank[inner], made[inner] = self.joins(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            sizes = np.diff(starts, append=len(unit))
            best = np.minimum.reduceat(rank, starts)
            over = best == NEVER
            if over.any():
                tokens[unit[starts[over]]] = np.add.reduceat(self.cost[symbols], starts)[over]
                open_ = np.repeat(~over, sizes)
                symbols, unit, rank, made = symbols[open_], unit[open_], rank[open_], made[open_]
                best, sizes = best[~over], sizes[~over]
            at = self._together(symbols, unit, made, np.flatnonzero(rank == np.repeat(best, sizes)), rank)
            symbols[at] = made[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, unit, rank, made = symbols[left], unit[left], rank[left], made[left]
            at = at - np.arange(len(at))
            changed = np.concatenate((at - 1, at))
        return tokens

    def _together(self, symbols, unit, made, at, rank) -> np.ndarray:
        """Those of the best pairs ``at`` that can be joined in one step.

        Of pairs that overlap, every other one counts. Where joining one pair would open a pair
        that is as good or better, the order matters and only the unit's leftmost pair is taken.
        """
        if not len(at):
            return at
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[(at - run) % 2 == 0]
        first = np.diff(unit[at], prepend=-1) != 0
        if first.all():
            return at
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = symbols[before]
        close = np.flatnonzero(np.diff(at, prepend=-9) == 2)
        left[close] = made[at[close - 1]]
        opens = (at > 0) & (unit[before] == unit[at]) & (self.joins(left, made[at])[0] <= rank[at])
        opens |= (at + 2 < len(symbols)) & (unit[after] == unit[at]) & (self.joins(made[at], symbols[after])[0] <= rank[at])
        return at[first | ~np.isin(unit[at], unit[at[opens]])]

    def queued(self, symbols: list[int]) -> int:
        """Tokens of one long unit, merged pair by pair, best and then leftmost first."""
        if not self.queue_pairs:
            self.queue_pairs = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made.tolist())))
        find, size, end = self.queue_pairs.get, self.size, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(*join, i, key) for i, key in enumerate(a * size + b for a, b in zip(symbols, symbols[1:]))
                   if (join := find(key))]
        waiting = [(rank, i, key, made) for rank, made, i, key in waiting]
        heapify(waiting)
        while waiting:
            _, i, key, made = heappop(waiting)
            j = after[i]
            if symbols[i] < 0 or j >= end or symbols[i] * size + symbols[j] != key:
                continue  # one of the two was used up by an earlier merge
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (join := find(symbols[a] * size + symbols[b])):
                    heappush(waiting, (join[0], a, symbols[a] * size + symbols[b], join[1]))
        return int(self.cost[[s for s in symbols if s >= 0]].sum())

    def units(self, units: list[bytes]) -> np.ndarray:
        """Tokens of every unit."""
        texts = [u.decode() for u in units]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = self.symbol[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        long = np.flatnonzero(lengths > LONG_UNIT)
        ends = np.cumsum(lengths)
        found = {i: self.queued(symbols[ends[i] - lengths[i]:ends[i]].tolist()) for i in long.tolist()}
        short = lengths <= LONG_UNIT
        tokens = np.zeros(len(units), np.int64)
        tokens[short] = self.merged(symbols[np.repeat(short, lengths)], lengths[short])
        tokens[long] = list(found.values())
        return tokens

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a run; a text begins with the blank that the model puts there."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        cut = np.append(True, self.cuts[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]])
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        edges = np.append(starts, len(data))
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        distinct = units.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        tokens = np.fromiter(map(self.known.get, names, [0] * len(names)), np.int64, len(names))
        new = np.flatnonzero(tokens == 0)
        if len(new):
            missing = [names[i] for i in new.tolist()]
            tokens[new] = self.units(missing)
            self.known.update((u, n) for u, n in zip(missing, tokens[new].tolist()) if len(u) <= MEMO_BYTES)
            if len(self.known) > MEMO_UNITS:  # the units met first are the frequent ones
                self.known = dict(islice(self.known.items(), MEMO_UNITS // 2))
        return sums(tokens[distinct.indices.to_numpy()], np.searchsorted(starts, offsets))


def piece_scores(folder: str | None = None, file: str = MODEL_FILE) -> dict[str, float]:
    """Scores of a model's ordinary pieces; ``folder`` defaults to the variable TOKENIZER_DIR."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def token_counts(docs: DataFrame, scores: dict[str, float], limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``; others ignored).

    ``scores`` are the pieces of a BPE model that keeps texts as they are, puts a blank before
    them and falls back to bytes. ``n_bytes`` is the text's length in UTF-8 and ``over_limit``
    tells whether it has more than ``limit`` tokens. Null and empty texts have no tokens; equal
    rows are counted each. A null ``doc_id`` stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(scores))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for rows in batches:
            for first, end, data, offsets in byte_runs(rows.column("text")):
                yield batch(schema, rows.column("doc_id")[first:end], rows.column("n_bytes")[first:end],
                            counter.count(data, offsets))

    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(BLANK), F.lit(" "))))
                        .otherwise("").alias("text"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of the ``documents`` table and whether they exceed a context of 4,096 tokens."""
    return token_counts(read(spark, path, "documents"), piece_scores())
