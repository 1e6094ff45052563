"""Benchmark decontamination: find short test items inside long documents.

An item counts as contained when a document holds at least ``threshold`` of its distinct
five-word shingles. Items are partitioned by size, and each size class keeps as its MinHash
signature the k smallest shingle hashes of an item, with k taken from the class's largest size:
a document that misses all k would miss more than the threshold allows, so the search loses
nothing. Documents are read once; their shingles probe the signatures, and the few documents
that hit one are compared with the whole shingle set of the item. Signatures of a large benchmark
are not broadcast; the shingles then travel with the id and a hash of their document.

Everything is DataFrame code and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.common import read, stored

WORDS = 5
THRESHOLD = 0.8
# Signatures of this many items (about 100 bytes a shingle) still fit a small executor's memory.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def item_shingles(items: DataFrame, k: int) -> DataFrame:
    """``item_id, width, shingles``: the distinct shingles of every item with a word.

    An item with fewer than ``k`` words is one shingle of its own width. Rows that repeat an id
    count as one item with the shingles of all of them.
    """
    split = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    split = split.withColumn("width", F.least(F.size("w"), F.lit(k)))
    parts = split.select("item_id", "width", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("width") + 1),
        lambda i: F.array_join(F.slice("w", i, F.col("width")), " "))).alias("shingle"))
    return parts.groupBy("item_id", "width").agg(F.collect_set("shingle").alias("shingles"))


def signatures(items: DataFrame, threshold: float) -> DataFrame:
    """``item_id, width, hash``: the smallest hashes of each item, as many as its size class needs."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    count = (F.floor(largest * F.lit(1 - threshold) + 1e-9) + 1).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return items.select("item_id", "width", F.explode(F.slice(hashes, F.lit(1), count)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, k: int = WORDS) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared, containment`` for every item found in a document.

    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other columns are
    ignored. Null and wordless texts match nothing. Documents that repeat an id are reported
    once, with their best containment.
    """
    known = stored(item_shingles(items, k), "benchmark-shingles")
    probes = signatures(known, threshold)
    # At most k different widths; all but the last come from items shorter than a shingle.
    widths = sorted(r[0] for r in known.select("width").distinct().collect())
    small = known.select(F.sum(F.size("shingles"))).first()[0] or 0
    in_place = small <= BROADCAST_ROWS
    bounded = F.broadcast if in_place else (lambda df: df)
    # A search in place has the text at hand. Where shingles are shuffled, they carry only its hash.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    carried = ["doc_id", "version", *(["text"] if in_place else [])]
    split = texts.select(*carried, words(F.col("text")).alias("w"))
    found = None
    for width in widths:
        at = split.where(F.size("w") >= width).select(
            *carried, "w", F.explode(F.sequence(F.lit(0), F.size("w") - width)).alias("i"))
        shingle = F.concat_ws(" ", *[F.col("w")[F.col("i") + j] for j in range(width)])
        hits = (at.select(*carried, F.xxhash64(shingle).alias("hash"))
                .join(bounded(probes.where(F.col("width") == width).select("item_id", "hash")), "hash")
                .select(*carried, "item_id"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = split.where("false").select(*carried, F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"))
    listed = F.collect_set("item_id").alias("items")
    if in_place:
        hit = found.groupBy("doc_id", "version").agg(F.first("text").alias("text"), listed)
    else:
        keys = found.groupBy(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version")).agg(listed)
        hit = texts.join(keys, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")))
    candidates = hit.select("doc_id", words(F.col("text")).alias("w"), F.explode("items").alias("item_id"))
    held = F.transform(F.sequence(F.lit(1), F.size("w") - F.col("width") + 1),
                       lambda i: F.array_join(F.slice("w", i, F.col("width")), " "))
    shared = F.size(F.array_intersect("shingles", held))
    return (candidates.join(bounded(known), "item_id")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"),
                    shared.cast("long").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= threshold - 1e-12)
            .groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared"),
                                              F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    found = contained_items(docs, items, threshold).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Items of the ``benchmark`` table found inside ``documents``."""
    return contained_items(read(spark, path, "documents"), read(spark, path, "benchmark"))
