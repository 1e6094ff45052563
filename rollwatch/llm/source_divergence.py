"""How the vocabulary of each text source differs from other sources of its language.

Every source gives each term of its language a smoothed share, and two sources differ by a sum over
all terms. Most terms occur in few sources, so the sum starts from two sources without any
occurrence and is corrected: once per distinct share of a source, and once per pair of sources that
share a term. For the second part each term becomes a row of its nonzero counts in the order of the
sources. The sorted rows form a frequent-pattern tree whose nodes know how many terms pass through
them, and each pair of a node and one of its ancestors corrects the pair of their sources
once for all these terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch, byte_runs
from rollwatch.llm.common import read, stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
RUN_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 20  # pairs that a task holds in memory
# Bytes of terms with A to Z as a to z; 0 elsewhere. Terms are ASCII letters and all other characters.
LETTER = np.arange(256, dtype=np.uint8)
LETTER[:128] = 0
LETTER[97:123] = LETTER[65:91] = np.arange(97, 123)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the exact sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values[order], starts) if len(starts) else values[:0]


def summed_pairs(rows: np.ndarray) -> np.ndarray:
    """Distinct pairs in the first two columns with the exact sum of the third."""
    rows = rows[np.lexsort(rows.T[1::-1])]
    starts = np.flatnonzero(np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1))[:len(rows)])
    return np.column_stack((rows[starts, :2], np.add.reduceat(rows[:, 2], starts))) if len(rows) else rows


def run_counts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For each group of a run of texts and each term in it: group, term, occurrences, documents."""
    letters = LETTER[data]
    inside = letters > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~np.append(False, inside[:-1]) | edge[:-1]))
    text = letters[inside]
    place = np.append(np.cumsum(inside)[starts] - 1, len(text)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(place), pa.py_buffer(text)]).dictionary_encode()
    size = max(len(terms.dictionary), 1)
    document = np.repeat(np.arange(len(group)), np.diff(np.searchsorted(starts, offsets)))
    keys, count = summed(document * size + terms.indices.to_numpy(), np.ones(len(starts), np.int64))
    keys = group[keys // size] * size + keys % size
    distinct, occurrences = summed(keys, count)
    return distinct // size, terms.dictionary.take(pa.array(distinct % size)), occurrences, summed(keys, np.ones_like(keys))[1]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences, and rows that hold the term."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("documents", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs, sources = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            width = max(len(sources.dictionary), 1)
            groups = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
            for first, end, data, offsets in byte_runs(rows.column("text"), RUN_BYTES):
                group, term, n, documents = run_counts(data, offsets, groups[first:end])
                yield batch(schema, langs.dictionary.take(pa.array(group // width)),
                            sources.dictionary.take(pa.array(group % width)), term.cast(pa.large_string()).cast(pa.string()),
                            n, documents)

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for any counts."""
    return F.expr(f"if(terms = 0, 1, 1 + cast(1000000000 as decimal(10,0)) * ({count} + 2) div ({total} + 2 * terms))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_corrections(offsets: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray,
                     times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Corrections of source pairs by the prefix tree of sorted term rows: two sources and a sum.

    Row ``i`` lies between two ``offsets``, stands for ``times[i]`` terms and has for each of its
    sources the share ``p`` of these terms and the share of an ``absent`` term.
    """
    start, length = offsets[:-1], np.diff(offsets)
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(source)) - start[row]
    above = np.where((row > 0) & (depth < length[row - 1]), start[row - 1] + depth, 0)
    new = (row == 0) | (depth >= length[row - 1]) | (source != source[above]) | (p != p[above])
    shared = np.minimum.reduceat(np.where(new, depth, length[row]), start)  # length of the prefix in common with the row before
    passed = np.append(0, np.cumsum(times))
    for level in range(1, length.max()):
        first = np.flatnonzero(shared <= level)
        terms = passed[np.append(first[1:], len(length))] - passed[first]
        deep = length[first] > level
        first, terms = first[deep], terms[deep]
        step = max(PAIRS_AT_ONCE // level, 1)
        for i in range(0, len(first), step):
            node = start[first[i:i + step], None] + level
            over = start[first[i:i + step], None] + np.arange(level)
            change = (differences(p[over], p[node]) - differences(p[over], absent[node])
                      - differences(absent[over], p[node]) + differences(absent[over], absent[node]))
            yield source[over].reshape(-1), np.repeat(source[node[:, 0]], level), (change * terms[i:i + step, None]).reshape(-1)


def shared_term_corrections(items: DataFrame) -> DataFrame:
    """``a, b, correction`` for sources ``a < b`` with terms in common.

    ``items`` has ``lang, term, source_id, p, absent``. Equal rows of terms are counted first and
    then dealt in sorted order, so that a path that very many terms share is no burden for one task.
    """
    paths = (items.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source_id", "p", "absent"))).alias("path"))
             .where(F.size("path") > 1).groupBy("path").agg(F.count("*").alias("times")))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("correction", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for rows in batches:
            if not rows.num_rows:
                continue
            path = rows.column("path")
            offsets = path.offsets.to_numpy().astype(np.int64)
            source, p, absent = (c.to_numpy() for c in path.flatten().flatten())
            for found in tree_corrections(offsets - offsets[0], source, p, absent, rows.column("times").to_numpy()):
                held = summed_pairs(np.concatenate((held, np.column_stack(found))))
                if len(held) > PAIRS_AT_ONCE:
                    yield batch(schema, *held.T)
                    held = held[:0]
        yield batch(schema, *held.T)

    return (stored(paths, "term-paths").repartitionByRange("path").sortWithinPartitions("path")
            .mapInArrow(run, "a long, b long, correction long").groupBy("a", "b").agg(F.sum("correction").alias("correction")))


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"),
                       F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the rest of its language.

    ``docs`` has ``text, lang, source``; nulls count as empty strings and other columns are
    ignored. Terms are runs of ASCII letters (case ignored) and non-ASCII characters; a language
    keeps those found in at least ``min_documents`` of its rows. With ``part`` = "pair", ``item`` is another
    source of the language and ``value`` their difference over all terms, 0 without any term. With
    "term", ``item`` is one of the ``top`` terms that the source uses more than its language does.
    ``rank`` goes from the largest value down, ties by the item's bytes.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(term_counts(docs).groupBy("lang", "term")
                   .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"),
                        F.collect_list(F.struct("source", "n")).alias("sources"))
                   .where(F.col("documents") >= min_documents).drop("documents"), "source-terms")
    counts = terms.select("lang", "term", "lang_n", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
                    .na.fill(0).withColumn("source_id", F.monotonically_increasing_id())
                    .withColumn("absent", share("0", "total")), "sources")
    items = stored(counts.join(groups, ["lang", "source"])
                   .select("lang", "source", "source_id", "term", "absent", share("n", "total").alias("p"),
                           share("lang_n", "lang_total").alias("q")), "source-shares")

    other = groups.select("lang", F.col("source").alias("item"), F.col("source_id").alias("item_id"), F.col("absent").alias("item_absent"))
    distinct = items.groupBy("lang", "source_id", "absent", "p").agg(F.count("*").alias("times"))
    one_sided = (distinct.join(other, "lang").where("source_id != item_id")
                 .groupBy(F.least("source_id", "item_id").alias("a"), F.greatest("source_id", "item_id").alias("b"))
                 .agg(F.sum(F.col("times") * (difference("p", "item_absent") - difference("absent", "item_absent"))).alias("correction")))
    corrections = (one_sided.unionByName(shared_term_corrections(items))
                   .groupBy("a", "b").agg(F.sum("correction").alias("correction")))
    pairs = (groups.join(other, "lang").where("source_id != item_id")
             .withColumns({"a": F.least("source_id", "item_id"), "b": F.greatest("source_id", "item_id")})
             .join(corrections, ["a", "b"], "left")
             .withColumn("value", F.col("terms") * difference("absent", "item_absent") + F.coalesce("correction", F.lit(0))))
    special = items.where("p > q").select("lang", "source", F.col("term").alias("item"), difference("p", "q").alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(special, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """Differences between the sources of each language in the ``documents`` table."""
    return source_divergence(read(spark, path, "documents"))


# The same result in DuckDB, with every term compared in every pair of sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS row_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
  FROM documents),
words AS (
  SELECT row_id, lang, source,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT row_id) >= 10),
lang_sizes AS (SELECT lang, count(*) AS terms, sum(lang_n) AS lang_total FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(n, 0) + 2)) // (coalesce(total, 0) + 2 * terms) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 2)) // (lang_total + 2 * terms) AS q
  FROM sources JOIN kept USING (lang) JOIN lang_sizes USING (lang)
  LEFT JOIN counts USING (lang, source, term) LEFT JOIN sizes USING (lang, source)),
pair_sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN pair_sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
  FROM parts)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 10
"""
