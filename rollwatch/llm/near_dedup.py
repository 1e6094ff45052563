"""Near-duplicate documents by an LSH forest.

Every document has a MinHash signature in several orders, the trees of the forest. Documents that
agree on the first values of an order share a region of that tree. There are so many trees that two
documents with the wanted overlap share a region in all but one of five million cases. The depth
follows the crowd: members of a region with many documents also share deeper regions with those that
have the longest common prefix with them. Links are found in two rounds, so that
groups of thousands of copies cost little more than as many comparisons as they have members:

1. Each member is compared with its regions' most central ones: the documents whose regions are
   shared by the most others, as an original's are by its edited copies. Every comparison reads both whole
   shingle sets and keeps their difference.
2. Members of one centre that still lie in different groups may be linked with each other. If they
   are, their differences from the centre have a known number of shingles in common, so one of the
   rarest of them must already match. Only such pairs are compared, by their differences.

Documents with equal sets are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch, byte_runs
from rollwatch.llm.common import read, stored
from rollwatch.llm.components import component_labels
from rollwatch.llm.shingle_sets import Forest, mixed, shingle_sets

WORDS, PERCENT = 5, 80
SALTS = 256
CROWDED = 32  # members of a region from which its tree is followed further down


def signatures(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, n, same, also, keys, sketch``: set size, two hashes of the whole set, MinHash data."""
    forest = Forest(percent)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.int64()), ("also", pa.int64()),
                        ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, data, offsets in byte_runs(rows.column("text")):
                sets = shingle_sets(data, offsets, k)
                values = [forest.values(s) if len(s) else None for s in sets]
                both = np.array([(s.sum(), mixed(s).sum()) for s in sets], np.uint64).view(np.int64)
                yield batch(schema, rows.column("doc_id")[first:end], [len(s) for s in sets], both[:, 0], both[:, 1],
                            [None if v is None else forest.keys(v) for v in values],
                            [None if v is None else forest.sketch(v) for v in values])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(run, "doc_id long, n long, same long, also long, keys array<long>, sketch array<long>")


def forest_regions(classes: DataFrame) -> DataFrame:
    """``id, region, size``: the regions that each document of ``classes`` (``id, keys, sketch``) shares.

    In a crowded region eight further values of the tree's order lead to a deeper one.
    """
    def shared(members: DataFrame) -> DataFrame:
        return members.join(members.groupBy("region").agg(F.count("*").alias("size")).where("size > 1"), "region")

    deeper = F.expr("shiftrightunsigned(sketch[tree % 16], 32 * (tree div 16 % 2)) & 4294967295")
    spread = classes.select("id", "sketch", F.posexplode("keys").alias("tree", "region")).select("id", "region", deeper.alias("next"))
    wide = stored(shared(spread), "regions")
    deep = shared(wide.where(F.col("size") > CROWDED).select("id", F.xxhash64("region", "next").alias("region")))
    return stored(wide.select("id", "region", "size").unionByName(deep), "region-members")


def hub_pairs(members: DataFrame) -> DataFrame:
    """``a, b``: every member ``b`` of a region with the region's most central member ``a``."""
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = (members.join(weight, "id").groupBy("region")
            .agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub")))
    return members.join(hubs, "region").select(F.col("hub").alias("a"), F.col("id").alias("b")).where("a != b").distinct()


def compared_sets(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``a, b, linked, n_a, n_b, difference`` of two whole shingle sets: whether the shared part of
    their union reaches ``percent``, their sizes, and the shingles that only one of them has.

    Each partner ``b`` travels to a copy of ``a``; a member with many partners is copied to up
    to ``SALTS`` places, so that no task has to compare them all.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    partners = salted.join(texts, F.col("b") == F.col("id")).select("a", "salt", "b", "text")
    heads = (salted.select("a", "salt").distinct().join(texts, F.col("a") == F.col("id"))
             .select("a", "salt", F.lit(None).cast("long").alias("b"), "text"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                        ("difference", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for rows in batches:
            firsts, partners = rows.column("a").to_pylist(), rows.column("b").to_pylist()
            for first, _, data, offsets in byte_runs(rows.column("text")):
                made = []
                for i, shingles in enumerate(shingle_sets(data, offsets, k), first):
                    if partners[i] is None:  # sorts before the partners
                        head = shingles
                        continue
                    apart = np.setxor1d(head, shingles, assume_unique=True)
                    union = (len(head) + len(shingles) + len(apart)) // 2
                    made.append((firsts[i], partners[i], 100 * (union - len(apart)) >= percent * union,
                                 len(head), len(shingles), apart.view(np.int64)))
                yield batch(schema, *(zip(*made) if made else ([],) * 6))

    return (heads.unionByName(partners).repartition("a", "salt").sortWithinPartitions("a", "salt", "b")
            .select("a", "b", "text").mapInArrow(run, "a long, b long, linked boolean, n_a long, n_b long, difference array<long>"))


def open_members(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """The comparisons with centres whose members lie in different groups, and each member's group.

    ``outside`` marks members that are not in their centre's group.
    """
    group = lambda node: labels.select(F.col("node").alias(node), F.col("label").alias(f"{node}_label"))
    tagged = (compared.select("a", "b").join(group("a"), "a", "left").join(group("b"), "b", "left")
              .select("a", "b", F.coalesce("b_label", "b").alias("label"),
                      (F.coalesce("b_label", "b") != F.coalesce("a_label", "a")).alias("outside")))
    mixed = tagged.groupBy("a").agg(F.count("*").alias("members"), F.max("outside").alias("any")).where("members > 1 and any")
    return compared.join(tagged.join(mixed, "a", "left_semi"), ["a", "b"])


def pairs_to_compare(members: DataFrame, percent: int) -> DataFrame:
    """``x, y, a``: ``members`` of one centre ``a`` that lie in different groups and may be linked.

    Two sets are linked when at most (100 - p) / (100 + p) times as many shingles as both have are in
    one of them only. Let ``excess`` be the amount by which a document misses that limit with its centre,
    in units of 1 / (100 + p). If two documents are linked, their differences from the centre share at least
    (excess + excess' + 2 (100 - p) * size of the centre) / (2 (100 + p)) shingles. That is more than
    none if one of them is outside the centre's group. In any common order of shingles, the first shared one must
    leave ``room`` for the others; with the rarest shingles first, few other pairs meet there.
    """
    more, less = 100 + percent, 100 - percent
    sized = members.select("a", "b", "label", "outside", "n_a", F.size("difference").alias("size"),
                           (more * F.size("difference") - less * (F.col("n_a") + F.col("n_b"))).alias("excess"))
    shingles = members.select("a", "b", F.explode("difference").alias("shingle"))
    common = shingles.groupBy("a", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    rarest = Window.partitionBy("a", "b").orderBy("times", "shingle")
    placed = (shingles.join(common, ["a", "shingle"], "left")
              .withColumn("place", F.row_number().over(rarest) - 1).where("times > 1").join(sized, ["a", "b"])
              .withColumn("room", 2 * more * (F.col("size") - F.col("place")) - 2 * less * F.col("n_a") - F.col("excess")))
    side = lambda x: placed.select("a", "shingle", F.col("b").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("label", "outside", "excess", "room")])
    return (side("x").where("outside_x").join(side("y"), ["a", "shingle"])
            .where("label_x != label_y and excess_x <= room_y and excess_y <= room_x and (x < y or not outside_y)")
            .groupBy("x", "y").agg(F.min("a").alias("a")))


def linked_by_differences(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the linked ones of ``pairs``, from their differences to the same centre."""
    own = lambda x: members.select("a", F.col("b").alias(x), F.col("n_b").alias(f"n_{x}"), F.col("difference").alias(f"difference_{x}"))
    apart = F.size("difference_x") + F.size("difference_y") - 2 * F.size(F.array_intersect("difference_x", "difference_y"))
    return (pairs.join(own("x"), ["a", "x"]).join(own("y"), ["a", "y"])
            .where((100 + percent) * apart <= (100 - percent) * (F.col("n_x") + F.col("n_y")))
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def near_duplicates(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id, text``; other columns are ignored. Two documents are linked when
    their sets of ``k``-word shingles overlap by at least ``percent`` of the union;
    ``component_id`` is the smallest id that can be reached over links and ``kept`` marks it.
    Null texts and texts without words have an empty set and are linked with nothing. A null id
    belongs to the component of its text and is kept only when it is alone there.
    """
    signed = stored(signatures(docs, k, percent), "signatures")
    content = ["n", "same", "also"]
    classes = stored(signed.where("n > 0").groupBy(*content)
                     .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")), "classes")
    members = forest_regions(classes.where("id is not null"))
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
                   .join(members.select("id").distinct(), "id", "left_semi"), "region-texts")
    compared = stored(compared_sets(stored(hub_pairs(members), "hub-pairs"), texts, k, percent), "compared")
    labels = component_labels(compared.where("linked"))
    mixed = stored(open_members(compared, labels), "open-members")
    pairs = stored(pairs_to_compare(mixed, percent), "member-pairs")
    more = stored(linked_by_differences(pairs, mixed, percent), "links")
    if not more.isEmpty():
        labels = component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))
    grouped = (classes.join(labels, F.col("id") == F.col("node"), "left")
               .select(*content, F.coalesce("label", "id").alias("component_id")))
    return (signed.join(grouped, content, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of every group of near duplicates."""
    kept = near_duplicates(docs, k, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Near duplicates of the ``documents`` table: three-word shingles, overlap of 85 percent."""
    return near_duplicates(read(spark, path, "documents"), k=3, percent=85)
