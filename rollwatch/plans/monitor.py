"""The monitor as it runs for months: one store that outlasts every run.

The store folder holds typed facts, quarantined messages and the exclusion set. It is filled from
an export once; from then on each run starts from what the run before left, decodes only results
it has not loaded yet, and later analyses leave out the vantage points that earlier runs excluded.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.operators import facts as facts_ops
from rollwatch.operators import trust
from rollwatch.operators.joins import bounded_broadcast
from rollwatch.plans.store import FactStore, ingest, materialize, refresh_ranges_for


@dataclass
class Run:
    """What one run did."""

    run: int
    loaded: int
    new_facts: int
    stored_facts: int
    observations: int
    vps: int
    new_exclusions: int


RUNS = ("run bigint, loaded bigint, new_facts bigint, stored_facts bigint, observations bigint, vps bigint, "
        "new_exclusions bigint")


def open_store(spark: SparkSession, path: str, export: DataFrame, excluded: DataFrame) -> FactStore:
    """The lasting store at ``path``; on first use the exported facts and the exclusion set are
    imported. An import that was interrupted is completed the next time."""
    store = FactStore(spark, path, seed=export)
    if store.exclusions() is None:
        store.import_seed()
        store.exclude(excluded)  # written last, so it marks a complete import
    store.seed = None
    return store


def failing_vps(store: FactStore, registry: DataFrame, until: int | None, work_dir: str) -> DataFrame | None:
    """VPs that fail validation in the stored trust-chain facts up to ``until``; None when these
    span fewer than two buckets."""
    obs = facts_ops.observations(store.read(goals=["trustchain"]), registry, store.exclusions(), "trustchain", stop=until)
    matrix = materialize(trust.return_code_matrix(obs), f"{work_dir}/matrix")
    return trust.ground_truth_vps(trust.vp_trust_states(matrix)) if trust.has_enough_buckets(matrix) else None


def monitor_once(raw: DataFrame, registry: DataFrame, store: FactStore, now: int, work_dir: str,
                 judge: bool = False, judge_until: int | None = None) -> Run:
    """One run at time ``now``: load what was downloaded by then and lies in the load ranges that
    the store asks for, then count what can be analysed. With ``judge``, resolvers that fail
    validation join the exclusion set; they count as excluded from the next run on."""
    ranges = materialize(refresh_ranges_for(store, registry, now), f"{work_dir}/ranges")
    loaded = facts_ops.load_ranges(raw.where(F.col("fetched_at") <= F.timestamp_seconds(F.lit(now))), ranges)
    rows = loaded.count()
    added = ingest(loaded, registry, store, work_dir).count()
    facts = store.read()
    known = facts.join(bounded_broadcast(registry.select(*facts_ops.REGISTRY_KEY)),
                       facts_ops.REGISTRY_KEY, "left_semi")
    seen = facts_ops.drop_excluded(known, store.exclusions()).agg(F.count("*"), F.count_distinct("vp")).first()
    failing = failing_vps(store, registry, judge_until, work_dir) if judge else None
    return Run(now, rows, added, facts.count(), seen[0], seen[1], 0 if failing is None else store.exclude(failing))


def monitoring_runs(raw: DataFrame, registry: DataFrame, store: FactStore, runs: list[int], work_dir: str,
                    judge_until: int | None = None) -> DataFrame:
    """Run the monitor at each of ``runs`` (epoch seconds, ascending) on one store and log every run.
    The first run also judges the resolvers, on trust-chain facts up to ``judge_until``."""
    log = [monitor_once(raw, registry, store, now, f"{work_dir}/run-{i}", i == 0, judge_until)
           for i, now in enumerate(runs)]
    return store.spark.createDataFrame([astuple(run) for run in log], RUNS)
