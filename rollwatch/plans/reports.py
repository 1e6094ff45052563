"""End-to-end analyses: refresh the fact store, select observations, and report key
visibility or trust states, as tables or as one JSON document per bucket."""

from __future__ import annotations

import calendar
import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwatch.operators import facts as facts_ops
from rollwatch.operators import keys, overlap, rollover, trust, visibility
from rollwatch.operators.responses import DEFAULT_ZONE
from rollwatch.plans.monitor import failing_vps, open_store
from rollwatch.plans.store import FactStore, materialize, refresh, write_snapshot
from rollwatch.sources.tables import Tables

log = logging.getLogger(__name__)

_DATE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}")


def parse_date(text: str | None) -> int | None:
    """A 'yyyy-MM-dd HH:mm' date in UTC as epoch seconds; None stays None."""
    if text is None:
        return None
    if not isinstance(text, str) or not _DATE.fullmatch(text):
        raise ValueError(f"date {text!r} is not in the form 'yyyy-MM-dd HH:mm'")
    return calendar.timegm(datetime.strptime(text, "%Y-%m-%d %H:%M").timetuple())


def check_record(record: str) -> None:
    if record not in facts_ops.KEY_RECORDS:
        raise ValueError(f"record must be one of {facts_ops.KEY_RECORDS}, not {record!r}")


def report_store(tables: Tables, run_dir: str, store_path: str | None = None) -> FactStore:
    """The lasting store at ``store_path``, or without one a store of this run only."""
    if store_path is not None:
        return open_store(tables.spark, store_path, tables.measurement_data, tables.excluded_vps)
    return FactStore(tables.spark, f"{run_dir}/store", seed=tables.measurement_data)


def exclusions(tables: Tables, store: FactStore) -> DataFrame:
    """The exclusion set the store has grown, or the given one."""
    own = store.exclusions()
    return tables.excluded_vps if own is None else own


def refreshed_store(tables: Tables, run_dir: str, goals, zone: str = DEFAULT_ZONE,
                    store_path: str | None = None) -> FactStore:
    """The fact store after loading the goals' new raw results (as the refresh job does)."""
    store = report_store(tables, run_dir, store_path)
    registry = tables.measurements.where(F.col("monitoring_goal").isin(list(goals)))
    refresh(tables.probe_results, registry, store, f"{run_dir}/refresh", stop=None, zone=zone)
    return store


def key_reports(tables: Tables, run_dir: str, goals, records=("dnskey", "ds"), start: str | None = None,
                stop: str | None = None, zone: str = DEFAULT_ZONE, store_path: str | None = None) -> DataFrame:
    """Visibility reports of several goals ('pubdelay', 'propdelay') after one refresh.

    The observations' key rows are written once to the run folder; buckets, visibility and
    responding VPs are all computed from that table. Columns: goal, record, bucket, target,
    key_class, key_tag, probes, share.
    """
    records = [records] if isinstance(records, str) else list(records)
    for record in records:
        check_record(record)
    lo, hi = parse_date(start), parse_date(stop)
    store = refreshed_store(tables, run_dir, goals, zone, store_path)
    facts = store.read(goals=list(goals), dedupe=False)
    obs = facts_ops.union_observations(*[
        facts_ops.observations(facts, tables.measurements, exclusions(tables, store), goal, records, lo, hi)
        for goal in goals])
    rows = materialize(visibility.observation_rows(obs), f"{run_dir}/key-rows")
    return visibility.key_report_from_rows(rows)


def key_report(tables: Tables, run_dir: str, goal: str, records=("dnskey", "ds"), start: str | None = None,
               stop: str | None = None, zone: str = DEFAULT_ZONE, store_path: str | None = None) -> DataFrame:
    """Visibility report of ``goal`` ('pubdelay' or 'propdelay') for the given records.

    Columns: record, bucket, target, key_class, key_tag, probes, share.
    """
    return (key_reports(tables, run_dir, [goal], records, start, stop, zone, store_path)
            .select("record", "bucket", "target", "key_class", "key_tag", "probes", "share"))


def key_sightings(tables: Tables, run_dir: str, goals=("pubdelay", "propdelay"), zone: str = DEFAULT_ZONE) -> DataFrame:
    """Key sightings of the refreshed store, written once to the run folder (see ``rollover``)."""
    store = refreshed_store(tables, run_dir, goals, zone)
    facts = store.read(goals=list(goals), dedupe=False)
    obs = facts_ops.union_observations(*[
        facts_ops.observations(facts, tables.measurements, exclusions(tables, store), goal, facts_ops.KEY_RECORDS)
        for goal in goals])
    return materialize(rollover.key_sightings(obs), f"{run_dir}/key-sightings")


def trustchain_states(tables: Tables, run_dir: str, start: str | None = None, stop: str | None = None,
                      zone: str = DEFAULT_ZONE, store_path: str | None = None):
    """Return-code matrix and VP states over the refreshed trust-chain facts."""
    lo, hi = parse_date(start), parse_date(stop)
    store = refreshed_store(tables, run_dir, ["trustchain"], zone, store_path)
    obs = facts_ops.observations(store.read(goals=["trustchain"]), tables.measurements, exclusions(tables, store),
                                 "trustchain", None, lo, hi)
    matrix = materialize(trust.return_code_matrix(obs), f"{run_dir}/matrix")
    return matrix, trust.vp_trust_states(matrix)


def key_overlap(tables: Tables, run_dir: str, ranges=overlap.RANGES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Resolvers that returned both of two keys in each range of days, from daily summaries in the run folder."""
    sightings = key_sightings(tables, run_dir, ["propdelay"], zone)
    return overlap.key_overlap(materialize(overlap.daily_sketches(sightings), f"{run_dir}/daily-sketches"), ranges)


def incident_causes(tables: Tables, run_dir: str, zone: str = DEFAULT_ZONE, ttl: int = rollover.TTL) -> DataFrame:
    """Incidents of bogus resolvers with the key-set changes just before them, after one refresh of both goals."""
    store = refreshed_store(tables, run_dir, ["trustchain", "pubdelay"], zone)
    states = trust.vp_trust_states(trust.return_code_matrix(trust_observations(tables, store)))
    incidents = materialize(trust.bogus_incidents(trust.trust_state_shares(trust.trust_state_counts(states))), f"{run_dir}/incidents")
    published = facts_ops.observations(store.read(goals=["pubdelay"], dedupe=False), tables.measurements, exclusions(tables, store),
                                       "pubdelay", facts_ops.KEY_RECORDS)
    changes = keys.key_set_changes(visibility.visibility(visibility.key_rows(published)))
    return rollover.incident_causes(incidents, changes, ttl)


def trustchain_report(tables: Tables, run_dir: str, start: str | None = None, stop: str | None = None,
                      zone: str = DEFAULT_ZONE, store_path: str | None = None) -> DataFrame:
    """Secure, insecure and bogus resolver counts and shares per bucket and IP version;
    empty (with a warning) when the data span fewer than two buckets."""
    matrix, states = trustchain_states(tables, run_dir, start, stop, zone, store_path)
    shares = trust.trust_state_shares(trust.trust_state_counts(states))
    if not trust.has_enough_buckets(matrix):
        log.warning("not enough trust-chain measurements: fewer than two buckets; no report")
        return shares.limit(0)
    return shares


def groundtruth_run(tables: Tables, run_dir: str, start: str | None = None, stop: str | None = None,
                    zone: str = DEFAULT_ZONE, complete_buckets_only: bool = False,
                    store_path: str | None = None) -> DataFrame:
    """Add VPs that fail validation to the exclusion set and write the merged set. With a lasting
    store they also join its own exclusion set, which all later reports on it apply.

    With ``complete_buckets_only``, only buckets in which both test domains were answered
    can exclude a VP, so a partial bucket at the edge of the range does not.
    """
    matrix, states = trustchain_states(tables, run_dir, start, stop, zone, store_path)
    store = report_store(tables, run_dir, store_path)
    merged = exclusions(tables, store).select("vp")
    if trust.has_enough_buckets(matrix):
        complete = None
        if complete_buckets_only:
            complete = trust.complete_buckets(trust_observations(tables, store, start, stop))
        merged = facts_ops.merge_exclusions(merged, trust.ground_truth_vps(states, complete))
    else:
        log.warning("not enough trust-chain measurements: fewer than two buckets; nothing added")
    merged = write_snapshot(merged, f"{run_dir}/excluded_vps")
    if store_path is not None:
        store.exclude(merged)
    return merged


def rollover_session(tables: Tables, run_dir: str, start: int, zone: str = DEFAULT_ZONE,
                     store_path: str | None = None) -> DataFrame:
    """Exclude resolvers that fail before ``start``, then report keys and trust states from ``start`` on.

    One refresh serves all reports. The failing resolvers join the store's exclusion set, which this and
    every later report on the store applies; their facts stay stored. One row per row of the publication,
    propagation and trust-chain reports: goal, record, bucket, target, series, probes, share.
    """
    store = open_store(tables.spark, store_path or f"{run_dir}/store", tables.measurement_data, tables.excluded_vps)
    refresh(tables.probe_results, tables.measurements, store, f"{run_dir}/refresh", zone=zone)
    failing = failing_vps(store, tables.measurements, start - 1, run_dir)
    if failing is not None:
        store.exclude(failing)
    excluded = store.exclusions()
    observed = facts_ops.observations(store.read(goals=["pubdelay", "propdelay"]), tables.measurements, excluded,
                                      ["pubdelay", "propdelay"], list(facts_ops.KEY_RECORDS), start)
    key_rows = visibility.key_report_from_rows(materialize(visibility.observation_rows(observed), f"{run_dir}/key-rows"))
    trusted = facts_ops.observations(store.read(goals=["trustchain"]), tables.measurements, excluded, "trustchain", start=start)
    matrix = materialize(trust.return_code_matrix(trusted), f"{run_dir}/reported-matrix")
    shares = trust.trust_state_shares(trust.trust_state_counts(trust.vp_trust_states(matrix)))
    if not trust.has_enough_buckets(matrix):
        shares = shares.limit(0)
    series = F.concat_ws(":", "key_class", F.col("key_tag").cast("string")).alias("series")
    return (key_rows.select("goal", "record", "bucket", "target", series, "probes", "share")
            .unionByName(shares.select(F.lit("trustchain").alias("goal"), F.lit(None).cast("string").alias("record"), "bucket",
                                       "target", F.col("state").alias("series"), "probes", "share")))


def trust_observations(tables: Tables, store: FactStore, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Trust-chain observations of a store already refreshed."""
    return facts_ops.observations(store.read(goals=["trustchain"]), tables.measurements, exclusions(tables, store),
                                  "trustchain", None, parse_date(start), parse_date(stop))


def _entries(key, value):
    return F.collect_list(F.struct(key.alias("key"), value.alias("value")))


def key_report_json(report: DataFrame) -> DataFrame:
    """One JSON document per (goal, record, bucket): target > key class > key tag >
    {probes, share}. Each level is built by one aggregation over the level below, so no
    list holds more than the keys of one bucket."""
    leaf = F.struct(F.col("probes").alias("probes"), F.col("share").alias("share"))
    tags = (report.groupBy("goal", "record", "bucket", "target", "key_class")
            .agg(F.map_from_entries(_entries(F.col("key_tag").cast("string"), leaf)).alias("m")))
    classes = (tags.groupBy("goal", "record", "bucket", "target")
               .agg(F.map_from_entries(_entries(F.col("key_class"), F.col("m"))).alias("m")))
    targets = (classes.groupBy("goal", "record", "bucket")
               .agg(F.map_from_entries(_entries(F.col("target"), F.col("m"))).alias("m")))
    return targets.select("goal", "record", "bucket",
                          F.to_json("m", {"ignoreNullFields": "false"}).alias("report"))


def trust_report_json(report: DataFrame) -> DataFrame:
    """One JSON document per bucket: IP version > state > {probes, share}."""
    leaf = F.struct(F.col("probes").alias("probes"), F.col("share").alias("share"))
    states = (report.groupBy("bucket", "target")
              .agg(F.map_from_entries(_entries(F.col("state"), leaf)).alias("m")))
    buckets = states.groupBy("bucket").agg(F.map_from_entries(_entries(F.col("target"), F.col("m"))).alias("m"))
    return buckets.select("bucket", F.to_json("m", {"ignoreNullFields": "false"}).alias("report"))


def exclusion_fixpoint(facts: DataFrame, registry: DataFrame, excluded: DataFrame, run_dir: str) -> DataFrame:
    """Repeat ground truth with the growing exclusion set until a round adds no VP.

    Each round's additions are written to the run folder before the next round reads them,
    so lineage stays one round deep. Returns (vp, round) for every VP added; the final
    exclusion set is written to ``<run_dir>/excluded_vps``.
    """
    spark = facts.sparkSession
    current = excluded.select("vp")
    listed = excluded.where(F.col("vp").isNotNull()).select("vp")
    rounds = []
    number = 0
    while True:
        number += 1
        obs = facts_ops.observations(facts, registry, current, "trustchain")
        matrix = trust.return_code_matrix(obs)
        if not trust.has_enough_buckets(matrix):
            break
        new = (trust.ground_truth_vps(trust.vp_trust_states(matrix))
               .join(listed, "vp", "left_anti")
               .withColumn("round", F.lit(number)))
        path = f"{run_dir}/round-{number}"
        new.write.mode("errorifexists").parquet(path)
        added = spark.read.schema("vp string, round int").parquet(path)
        if added.limit(1).count() == 0:
            break
        rounds.append(added)
        current = current.unionByName(added.select("vp"))
        listed = listed.unionByName(added.select("vp"))
    result = spark.createDataFrame([], "vp string, round int")
    for part in rounds:
        result = result.unionByName(part)
    write_snapshot(excluded.select("vp").unionByName(result.select("vp")), f"{run_dir}/excluded_vps")
    return result
