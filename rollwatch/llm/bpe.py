"""Byte-pair encoding by speculation and verification, and decoding.

A text falls into words, and the encoding of a word never depends on its neighbours, so every
distinct word is encoded once per worker and remembered. For the words that are new in a batch, greedy
longest match proposes tokens. A proposal is right exactly when every token is reachable and no
merge would join two adjacent tokens across their border; that is tested for all adjacent pairs
at once with numpy. Only words that fail are encoded by merging pair by pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch, byte_runs
from rollwatch.llm.common import read

TOKENIZER_FILE = "word_bpe_49k.json"
MEMO_WORDS = 600_000
# Latin letters and digits at the start of a word, then nothing or an ASCII character of another kind.
HALVES = r"(?s)^(?P<stem>[0-9A-Za-zÀ-ÖØ-öø-ɏ]*)(?P<rest>(?:[!-/:-@\[-`{-~].*)?)$"
NEVER = np.int64(1) << 40
# The characters with Unicode's White_Space property, for use inside a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the rest follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Encoder:
    """Encodes single words (texts without ASCII white space) with a word-level BPE file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: t for t, i in (self.vocabulary | self.added).items()}
        self.reach: dict[str, int] = {}  # longest token by its first four letters
        for token in self.vocabulary:
            letters = token.removesuffix(self.end)
            self.reach[letters[:4]] = max(len(letters), self.reach.get(letters[:4], 0))
        self.letters = byte_letters()
        patterns = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.split = regex.compile(patterns[0].replace(r"\s", SPACES))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._learn_merges(model["merges"])

    def _learn_merges(self, merges: list) -> None:
        """Rank of every merge, and for each token the merge that makes it."""
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in merges]
        ids = np.array([(self.vocabulary[a], self.vocabulary[b]) for a, b in pairs], np.int64)
        self.size = max(self.vocabulary.values()) + 1
        key = ids[:, 0] * self.size + ids[:, 1]
        self.order = np.argsort(key, kind="stable")
        self.keys = key[self.order]
        self.ranks = {pair: rank for rank, pair in enumerate(map(tuple, ids.tolist()))}
        self.born = np.full(self.size, -1, np.int64)  # letters exist before any merge
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.makes = [self.vocabulary[a + b] for a, b in pairs]
        made = np.array(self.makes, np.int64)
        first = np.unique(made, return_index=True)[1]
        self.born[made[first]], self.left[made[first]], self.right[made[first]] = first, ids[first, 0], ids[first, 1]
        # A token is reachable when its parts are and nothing joins across them before its merge.
        parts = np.flatnonzero(self.born >= 0)
        self.reachable = np.ones(self.size, bool)
        self.reachable[parts] = self.compatible(self.left[parts], self.right[parts], self.born[parts])
        for token in parts[np.argsort(self.born[parts])]:
            self.reachable[token] &= self.reachable[self.left[token]] & self.reachable[self.right[token]]

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge ranked before ``until`` joins token ``a`` with the token ``b`` after it.

        Goes back in time along the border: while the pair at the border existed, a merge of the
        two would have come first if its rank is below the rank at which either was used up.
        Among equal ranks the leftmost merge comes first.
        """
        a, b = a.copy(), b.copy()
        a_used, b_used = np.broadcast_to(until, a.shape).copy(), np.broadcast_to(until, a.shape).copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.order[at], NEVER)
            joined = (rank < a_used[open_]) & (rank <= b_used[open_]) & (rank < NEVER)
            joined &= rank != np.broadcast_to(until, a.shape)[open_]
            good[open_[joined]] = False
            born_a, born_b = self.born[x], self.born[y]
            undo_a = born_a > born_b
            first, second = open_[undo_a], open_[~undo_a]
            a_used[first], a[first] = born_a[undo_a], self.right[x[undo_a]]
            b_used[second], b[second] = born_b[~undo_a], self.left[y[~undo_a]]
            open_ = open_[~joined & (np.maximum(born_a, born_b) >= 0)]
        return good

    def greedy(self, letters: str) -> list[int]:
        """Longest match from the left; the last letter carries the end-of-word mark."""
        found, at, n, known = [], 0, len(letters), self.vocabulary.get
        while at < n:
            stop = min(n, at + self.reach.get(letters[at:at + 4], 3))
            token = known(letters[at:] + self.end) if stop == n else None
            stop -= stop == n and at + 1 < n
            while token is None and stop > at:
                token = known(letters[at:stop])
                stop -= token is None
            if token is None:
                return []
            found.append(token)
            at += len(self.pieces[token].removesuffix(self.end))
        return found

    def merged(self, letters: str) -> list[int]:
        """Exact encoding: the lowest-ranked merge first, leftmost first, over and over."""
        known, ranks = self.vocabulary, self.ranks
        parts = [known[c] for c in letters[:-1]] + [known[letters[-1] + self.end]]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapify(queue)
        while queue:
            rank, i, a, b = heappop(queue)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two was used up by an earlier merge
            parts[i], parts[j] = self.makes[rank], -1
            after[i] = k = after[j]
            for left, right in ((before[i], i), (i, k)):
                pair = (parts[left], parts[right]) if 0 <= left and right < len(parts) else None
                if pair in ranks:
                    heappush(queue, (ranks[pair], left, *pair))
            if k < len(parts):
                before[k] = i
        return [p for p in parts if p >= 0]

    def units(self, word: str) -> Iterator[str | int]:
        """Parts of a word that are encoded apart, in vocabulary letters; ids of added tokens."""
        for i, part in enumerate(self.special.split(word) if self.special and "<" in word else (word,)):
            if i % 2:
                yield self.added[part]
            elif part.isascii() and part.isprintable():
                for m in self.split.findall(part.lower()):
                    yield m
            elif part:
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for m in self.split.findall(text):
                    yield "".join([self.letters[b] for b in m.encode()])

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of every word."""
        units = [list(self.units(w)) for w in words]
        texts = list({u for us in units for u in us if isinstance(u, str)})
        proposed = [self.greedy(t) for t in texts]
        length = np.array([len(p) for p in proposed], np.int64)
        flat = np.array([i for p in proposed for i in p], np.int64)
        owner = np.repeat(np.arange(len(texts)), length)
        failed = length == 0
        failed[owner[~self.reachable[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        failed[owner[inner[~self.compatible(pairs // self.size, pairs % self.size)[where]]]] = True
        for i in np.flatnonzero(failed):
            proposed[i] = self.merged(texts[i])
        ids = dict(zip(texts, proposed))
        return [[i for u in us for i in (ids[u] if isinstance(u, str) else (u,))] for us in units]


def gathered(flat: np.ndarray, start: np.ndarray, length: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` numbered ``code``, one after the other, and where each begins and ends."""
    count = length[code]
    total = np.concatenate(([0], np.cumsum(count)))
    return flat[np.repeat(start[code] - total[:-1], count) + np.arange(total[-1])], total


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and the length of each list."""
    length = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, length.sum()), length


class Words:
    """Encodes texts by their distinct words and remembers a bounded number of words.

    Only ASCII white space separates words here, so that a word may still hold other white
    space, which its encoding drops. Words are looked up once per run of texts; the texts are
    put together from the words' ids with numpy. ``encode`` gives all ids of a list of words and
    each word's number of ids.
    """

    def __init__(self, encode, limit: int = MEMO_WORDS):
        self.encode, self.limit = encode, limit
        self.places = {"": 0}
        self.flat, self.length = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and where each text's ids begin and end."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        # Leading letters and digits are encoded apart from what follows them anyway, and case does
        # not count, so fewer distinct parts than words remain to encode.
        halves = pc.extract_regex(words.dictionary, HALVES)
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(halves, "stem")), words.dictionary)
        parts = pa.concat_arrays([stems, pc.fill_null(pc.struct_field(halves, "rest"), "")]).dictionary_encode()
        place = self.lookup(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
        start = np.cumsum(self.length) - self.length
        flat, ends = gathered(self.flat, start, self.length, place.reshape(2, -1).T.reshape(-1))
        flat, total = gathered(flat, ends[:-1:2], np.diff(ends[::2]), words.indices.to_numpy())
        offsets = split.offsets.to_numpy()
        return flat, total[offsets - offsets[0]]

    def lookup(self, parts: list[str]) -> np.ndarray:
        """The place of every part among those remembered; new ones are encoded first."""
        if len(self.places) > self.limit:  # the words met first are the frequent ones
            self.places = dict(islice(self.places.items(), self.limit // 2))
            self.length = self.length[:len(self.places)]
            self.flat = self.flat[:self.length.sum()]
        known = self.places.get
        place = np.array([known(p, -1) for p in parts], np.int64)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [parts[i] for i in missing.tolist()]
            flat, length = self.encode(new)
            place[missing] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(new, place[missing].tolist()))
            self.flat, self.length = np.concatenate((self.flat, flat)), np.concatenate((self.length, length))
        return place


class Decoder:
    """Token texts by id; without a decoder step the library joins them with single blanks."""

    def __init__(self, encoder: Encoder):
        size = max(encoder.pieces, default=-1) + 1
        self.pieces = pa.array([encoder.pieces.get(i) for i in range(size)], pa.string())
        self.numbers = pa.array([str(i) for i in range(size)], pa.string())

    @staticmethod
    def joined(texts: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """For every run of ``ids`` between two offsets the texts of its ids, joined by blanks.
        Ids without a text are left out."""
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts.take(pa.array(ids)))
        return pc.binary_join(lists, " ")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return self.joined(self.pieces, ids, offsets)


_tools: dict[str, tuple[Words, Decoder]] = {}


def tools(spec: str) -> tuple[Words, Decoder]:
    """This worker's encoder and decoder for a tokenizer file's text."""
    if spec not in _tools:
        encoder = Encoder(json.loads(spec))
        _tools[spec] = Words(lambda words: flattened(encoder.encode(words))), Decoder(encoder)
    return _tools[spec]


def tokenizer_text(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``docs`` (``doc_id, text``; others ignored).

    ``tokenizer`` is the text of a word-level BPE file. A null text counts as empty and gives no
    ids and an empty text.
    """
    def columns(ids: np.ndarray, offsets: np.ndarray, decoder: Decoder) -> tuple:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), \
            decoder.decode(ids, offsets).cast(pa.string())

    return _apply(docs, tokenizer, columns, {"ids": pa.list_(pa.int32()), "decoded": pa.string()},
                  "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: as ``encoded``, with digests of the
    decimal ids joined by blanks and of the decoded text instead of both."""
    def digests(texts: pa.Array) -> list[str]:
        return [hashlib.sha256(t.as_buffer()).hexdigest() for t in texts.cast(pa.large_binary())]

    def columns(ids: np.ndarray, offsets: np.ndarray, decoder: Decoder) -> tuple:
        return (np.diff(offsets), digests(decoder.joined(decoder.numbers, ids, offsets)),
                digests(decoder.decode(ids, offsets)))

    return _apply(docs, tokenizer, columns,
                  {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                  "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _apply(docs: DataFrame, tokenizer: str, columns, types: dict, ddl: str) -> DataFrame:
    """Encode every text and make the output ``columns`` from its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema({"doc_id": pa.int64()} | types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, decoder = tools(shared.value)
        for rows in batches:
            texts = rows.column("text")
            for first, end, _, _ in byte_runs(texts):
                yield batch(schema, rows.column("doc_id")[first:end], *columns(*words.ids(texts[first:end]), decoder))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, ddl)


def document_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Digests of the encoded and decoded texts of the ``documents`` table."""
    return encoding_digests(read(spark, path, "documents"), tokenizer_text())
