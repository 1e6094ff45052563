"""Tokenised documents in compact, checksummed blocks.

Documents are sorted by id, encoded with a tokenizer file, and written as a table of blocks:
each row holds whole documents, their ids, lengths and place in the stream, and the token ids
packed by the context-mixing range coder. Blocks can be read alone and in any order.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollwatch.llm import mixing_coder
from rollwatch.llm.arrays import batch, byte_runs
from rollwatch.llm.bpe import Words, flattened, gathered, tokenizer_text
from rollwatch.llm.common import read, stored

BLOCK_IDS = 1 << 20
TOGETHER = 64  # words encoded as one text
END_ID = 2
BLOCKS = "part int, start long, doc_ids array<long>, n_tokens array<long>, packed binary"

_encoders: dict[str, Words] = {}


def library_encoder(spec: str) -> Words:
    """This worker's word-wise encoder that calls the tokenizers library.

    Words of letters only have one token that ends a word, so many of them are encoded as one
    text and told apart by it; all others are encoded one by one.
    """
    if spec in _encoders:
        return _encoders[spec]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = json.loads(spec)["model"]["end_of_word_suffix"]
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def singly(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def together(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(closes[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else singly(words)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.array([w.isalpha() for w in words], bool)
        order = np.argsort(~letters, kind="stable")
        words, plain = [words[i] for i in order.tolist()], int(letters.sum())
        made = [together(words[i:min(i + TOGETHER, plain)]) for i in range(0, plain, TOGETHER)] + [singly(words[plain:])]
        flat, length = (np.concatenate(x) for x in zip(*made))
        return gathered(flat, np.cumsum(length) - length, length, np.argsort(order))[0], length[np.argsort(order)]

    _encoders[spec] = Words(encode)
    return _encoders[spec]


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks of at least ``block_ids`` token ids (the last of a partition may be shorter).

    ``docs`` has ``doc_id, text``; other columns are ignored. Every document ends with
    ``end_id``; a null text has no other. Documents follow each other by id, nulls first;
    ``start`` counts from the beginning of the partition ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("packed", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = library_encoder(shared.value), TaskContext.get().partitionId(), 0
        names, sizes, ids, held = [], [], [], 0

        def block():
            return batch(schema, [part], [start], [names], [sizes], [mixing_coder.encode(np.concatenate(ids))])

        for rows in batches:
            for first, end, _, _ in byte_runs(rows.column("text")):
                flat, offsets = words.ids(rows.column("text")[first:end])
                ids.append(np.insert(flat, offsets[1:], end_id))
                lengths = np.diff(offsets) + 1
                names += rows.column("doc_id")[first:end].to_pylist()
                sizes += lengths.tolist()
                held += int(lengths.sum())
                if held >= block_ids:
                    yield block()
                    start += held
                    names, sizes, ids, held = [], [], [], 0
        if names:
            yield block()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(run, BLOCKS)


def read_tokens(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from its block.

    ``start`` is the number of ids of all documents before it. A damaged block fails the job.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids = mixing_coder.decode(row["packed"]).astype("<u4")
                end = np.cumsum(row["n_tokens"])
                begin = end - row["n_tokens"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begin, end)]
                yield batch(schema, row["doc_ids"], begin + row["start"] + row["before"], row["n_tokens"], sums)

    # One row per partition, so this table is as small as the number of tasks.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                       .alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Write the ``documents`` table as token blocks and report what reading them back gives."""
    return read_tokens(stored(token_blocks(read(spark, path, "documents"), tokenizer_text()), "token-blocks"))
