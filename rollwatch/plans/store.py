"""Writing jobs: ingest raw results into the fact store, refresh it incrementally, and write
registry and exclusion snapshots.

The fact store has two parts: the exported facts it was seeded with (read-only, JSON
payloads) and the typed facts this library appends, Parquet partitioned by goal, query type
and UTC day. Appends are idempotent: only facts missing from both parts are written, and a
job that fails before its commit leaves no files, so a rerun or restart stores no fact twice.

Every message is decoded once per run: the decoded responses are staged as a table in the
run's folder (this also cuts the lineage, so a lost executor never re-runs the decoder over
the whole input), and both the facts and the quarantine are read from that table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwatch import schemas
from rollwatch.operators import facts as facts_ops
from rollwatch.operators.joins import bounded_broadcast
from rollwatch.operators.responses import DEFAULT_ZONE, decode, explode_responses, fact_payloads

PARTITIONS = ["monitoring_goal", "query_type", "day"]

STORED = T.StructType(list(schemas.FACTS.fields) + [T.StructField("batch", T.StringType()),
                                                     T.StructField("day", T.DateType())])
QUARANTINE = T.StructType([
    T.StructField("msm_id", T.LongType()), T.StructField("prb_id", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("vp", T.StringType()),
    T.StructField("abuf", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("raw", schemas.PROBE_RESULTS),
])
BROKEN = T.StructType([T.StructField("document", T.StringType()), T.StructField("file", T.StringType())])


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None if nothing was written there
    yet (on any file system Spark can reach)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def utc_day(ts="ts"):
    return F.to_date(F.timestamp_seconds(F.col(ts)))


class FactStore:
    """Seed facts (export form) plus typed facts appended under ``path``."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.facts_path = f"{self.path}/facts"
        self.quarantine_path = f"{self.path}/quarantine"
        self.exclusions_path = f"{self.path}/excluded_vps"
        self.broken_path = f"{self.path}/broken_documents"
        self.seed = seed

    def appended(self) -> DataFrame:
        """Typed facts appended to the store (not those it was seeded with)."""
        rows = self._appended_rows()
        if rows is None:
            return self.spark.createDataFrame([], schemas.FACTS)
        return rows.select(*schemas.FACT_COLUMNS)

    def _appended_rows(self) -> DataFrame | None:
        return read_if_written(self.spark, self.facts_path, STORED)

    def read(self, goals=None, query_types=None, days=None, dedupe: bool = True, since: int | None = None) -> DataFrame:
        """Every stored fact once, optionally only those of some goals, types and days, or
        with ``ts >= since`` (partition filters on the appended part, pushed-down filters on
        the seed). ``dedupe=False`` keeps repeated seed rows (see ``stored_facts``)."""
        parts = []
        if self.seed is not None:
            seed = facts_ops.stored_facts(self.seed, dedupe)
            if since is not None:
                seed = seed.where(F.col("ts") >= since)
            if goals is not None:
                seed = seed.where(F.col("monitoring_goal").isin(goals))
            if query_types is not None:
                seed = seed.where(F.col("query_type").isin(query_types))
            if days:
                lo, hi = min(days), max(days)
                seed = seed.where(F.col("ts").between(_day_start(lo), _day_start(hi) + 86399))
            parts.append(seed)
        rows = self._appended_rows()
        if rows is not None:
            if goals is not None:
                rows = rows.where(F.col("monitoring_goal").isin(goals))
            if query_types is not None:
                rows = rows.where(F.col("query_type").isin(query_types))
            if days:
                rows = rows.where(F.col("day").isin(days))
            if since is not None:
                rows = rows.where((F.col("day") >= F.to_date(F.timestamp_seconds(F.lit(since))))
                                  & (F.col("ts") >= since))
            parts.append(rows.select(*schemas.FACT_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], schemas.FACTS)
        # Appended facts are never in the seed, so the union holds every fact once.
        return facts_ops.union_observations(*parts)

    def append(self, candidates: DataFrame) -> DataFrame:
        """Write the distinct candidate facts the store lacks and return them.

        ``candidates`` should be cheap to evaluate twice (a staged table): the partitions it
        touches are listed first (goals x types x days, a small set), so the comparison
        reads only those partitions of the store.
        """
        cands = candidates.select(*schemas.FACT_COLUMNS).withColumn("day", utc_day())
        touched = cands.select("monitoring_goal", "query_type", "day").distinct().collect()
        if not touched:
            return self.spark.createDataFrame([], schemas.FACTS)
        goals = sorted({r[0] for r in touched})
        types = sorted({r[1] for r in touched})
        days = sorted({r[2] for r in touched})
        # The comparison is a set difference, so repeats in the store need not be removed first.
        existing = self.read(goals, types, days, dedupe=False)
        new = facts_ops.new_facts(cands.drop("day"), existing)
        batch = uuid.uuid4().hex
        # Rebalance (not a plain hash repartition): adaptive execution splits a partition
        # value holding a large share of the facts over several writers and merges small ones.
        (new.withColumn("batch", F.lit(batch)).withColumn("day", utc_day())
         .hint("rebalance", *PARTITIONS)
         .write.mode("append").partitionBy(*PARTITIONS).parquet(self.facts_path))
        return (self.spark.read.schema(STORED).parquet(self.facts_path)
                .where((F.col("batch") == batch) & F.col("monitoring_goal").isin(goals)
                       & F.col("query_type").isin(types) & F.col("day").isin(days))
                .select(*schemas.FACT_COLUMNS))

    def import_seed(self) -> DataFrame:
        """Convert the seed (export form, JSON payloads) into typed facts in the partitioned
        store, once; later reads then prune partitions instead of parsing JSON. Returns the
        facts imported (those the store did not hold yet)."""
        if self.seed is None:
            return self.spark.createDataFrame([], schemas.FACTS)
        seed, self.seed = self.seed, None
        return self.append_all(facts_ops.stored_facts(seed, dedupe=False))

    def append_all(self, facts: DataFrame) -> DataFrame:
        """Append distinct facts the store lacks without listing touched partitions first
        (for a large first load, where every partition is touched anyway)."""
        empty = self.seed is None and self._appended_rows() is None
        new = facts.select(*schemas.FACT_COLUMNS).distinct() if empty else facts_ops.new_facts(facts, self.read(dedupe=False))
        batch = uuid.uuid4().hex
        (new.withColumn("batch", F.lit(batch)).withColumn("day", utc_day())
         .hint("rebalance", *PARTITIONS)
         .write.mode("append").partitionBy(*PARTITIONS).parquet(self.facts_path))
        return (self.spark.read.schema(STORED).parquet(self.facts_path)
                .where(F.col("batch") == batch).select(*schemas.FACT_COLUMNS))

    def quarantine(self, messages: DataFrame) -> None:
        """Append unreadable messages that the quarantine does not hold yet."""
        rows = messages.select(*[f.name for f in QUARANTINE.fields]).distinct()
        existing = read_if_written(self.spark, self.quarantine_path, QUARANTINE)
        if existing is not None:
            rows = rows.subtract(existing)
        rows.write.mode("append").parquet(self.quarantine_path)

    def quarantined(self) -> DataFrame:
        existing = read_if_written(self.spark, self.quarantine_path, QUARANTINE)
        return existing if existing is not None else self.spark.createDataFrame([], QUARANTINE)


    def exclusions(self) -> DataFrame | None:
        """The store's own exclusion set, or None when it has none yet."""
        return read_if_written(self.spark, self.exclusions_path, schemas.EXCLUDED_VPS)

    def exclude(self, vps: DataFrame) -> int:
        """Add VPs to the exclusion set for all later analyses; returns how many were new.

        The first set is taken over as it is; afterwards each VP is added once.
        """
        known = self.exclusions()
        if known is None:
            vps.select("vp").write.parquet(self.exclusions_path)
            return self.exclusions().count()
        before = known.count()
        (vps.where(F.col("vp").isNotNull()).select("vp").distinct().join(known, "vp", "left_anti")
         .write.mode("append").parquet(self.exclusions_path))
        return self.exclusions().count() - before


def _day_start(day) -> int:
    import calendar
    return calendar.timegm(day.timetuple())


def stage_responses(raw: DataFrame, registry: DataFrame, staging_path: str,
                    zone: str = DEFAULT_ZONE, replace: bool = False) -> DataFrame:
    """Decode every response of ``raw`` once and write the result to ``staging_path``.

    The staged table holds, per response, its measurement stamp (NULL when unregistered),
    whether the message was readable, the text, reason and raw result of unreadable ones, and the
    fact payloads of readable ones. Returns the staged table read back. With ``replace``,
    an earlier attempt at the same path (a replayed micro-batch) is overwritten.
    """
    dims = bounded_broadcast(registry.select("msm_id", "monitoring_goal", "query_type", "target"))
    whole = raw.withColumn("raw", F.struct(*[f.name for f in schemas.PROBE_RESULTS.fields]))
    stamped = explode_responses(whole, keep=("raw",)).join(dims, "msm_id", "left")
    decoded = decode(stamped, key_texts=False)
    staged = decoded.select(
        "msm_id", "prb_id", "monitoring_goal", "query_type", "target", "ts", "vp", "malformed",
        F.when(F.col("malformed"), F.col("abuf")).alias("abuf"), "reason",
        F.when(F.col("malformed"), F.col("raw")).alias("raw"),
        F.when(~F.col("malformed"), fact_payloads(zone)).alias("payloads"))
    staged.write.mode("overwrite" if replace else "errorifexists").parquet(staging_path)
    return raw.sparkSession.read.parquet(staging_path)


def staged_facts(staged: DataFrame) -> DataFrame:
    """Facts of the registered, readable responses of a staged table (not de-duplicated)."""
    return (staged.where(~F.col("malformed") & F.col("monitoring_goal").isNotNull())
            .select("msm_id", "monitoring_goal", "query_type", "target", "ts", "vp", F.inline("payloads"))
            .select(*schemas.FACT_COLUMNS))


def staged_quarantine(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("malformed")).select(*[f.name for f in QUARANTINE.fields])


def ingest(raw: DataFrame, registry: DataFrame, store: FactStore, run_dir: str,
           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decode raw results, quarantine unreadable messages and append new facts.

    Returns the facts this run added (distinct; empty on a rerun).
    """
    staged = stage_responses(raw, registry, f"{run_dir}/staged", zone)
    store.quarantine(staged_quarantine(staged))
    return store.append(staged_facts(staged))


def ingest_downloads(documents: DataFrame, registry: DataFrame, store: FactStore, run_dir: str,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Ingest downloaded JSON documents (see ``read_downloads``). Broken ones are set aside in the
    store's folder with their text and file. Returns the facts added."""
    staged = materialize(documents, f"{run_dir}/documents")
    broken = staged.where(F.col("broken").isNotNull()).select(F.col("broken").alias("document"), "file").distinct()
    known = read_if_written(store.spark, store.broken_path, BROKEN)
    (broken if known is None else broken.subtract(known)).write.mode("append").parquet(store.broken_path)
    return ingest(staged.where(F.col("broken").isNull()), registry, store, run_dir, zone)


def refresh_ranges_for(store: FactStore, registry: DataFrame, stop: int, lookback: int = 300) -> DataFrame:
    """Load ranges per registered measurement from the store's high-water marks.

    Only facts at or after a measurement's registration count, so the store is read from
    the earliest registration time on (one number from the small registry), for the goals
    being refreshed: older days and other goals are pruned from the scan.
    """
    first = registry.agg(F.min("ts"), F.collect_set("monitoring_goal")).first()
    if first[0] is None:
        return facts_ops.refresh_ranges(facts_ops.high_water_marks(registry, store.read(dedupe=False)),
                                        stop, lookback)
    facts = store.read(goals=sorted(first[1]), dedupe=False, since=int(first[0]))
    marks = facts_ops.high_water_marks(registry, facts)
    return facts_ops.refresh_ranges(marks, stop, lookback)


def latest_result_time(raw: DataFrame) -> int | None:
    """The largest raw result time (a single number, the default end of a refresh)."""
    return raw.agg(F.max("timestamp")).first()[0]


def refresh(raw: DataFrame, registry: DataFrame, store: FactStore, run_dir: str, stop: int | None = None,
            lookback: int = 300, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load each measurement's raw results after its high-water mark (minus ``lookback``),
    decode them and append the new facts. Returns the facts added."""
    if stop is None:
        stop = latest_result_time(raw)
    if stop is None:
        return raw.sparkSession.createDataFrame([], schemas.FACTS)
    ranges = materialize(refresh_ranges_for(store, registry, stop, lookback), f"{run_dir}/ranges")
    loaded = facts_ops.load_ranges(raw, ranges)
    return ingest(loaded, registry, store, run_dir, zone)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to ``path`` and read it back: later branches of a plan
    share it instead of recomputing it, and its lineage ends here."""
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, path: str, one_file: bool = False) -> DataFrame:
    """Write a table as a new snapshot and read it back. ``one_file`` is for the registry, which
    stays small; the exclusion set grows with the probes and is written by as many tasks as it has."""
    (df.coalesce(1) if one_file else df).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export(facts: DataFrame, path: str) -> DataFrame:
    """Write facts in export form as one export ordered by msm_id, then ts.

    A range-partitioned sort writes part files in key order, so reading the folder's files
    in name order gives the ordered export.
    """
    out = facts_ops.export_form(facts).orderBy("msm_id", "ts")
    out.write.mode("errorifexists").parquet(path)
    return facts.sparkSession.read.schema(out.schema).parquet(path).orderBy("msm_id", "ts")
