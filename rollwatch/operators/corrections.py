"""Which published trust figures late results changed afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.functions.columns import bucket_start, percent
from rollwatch.operators.facts import drop_excluded
from rollwatch.operators.responses import attach_measurement, decode, explode_responses
from rollwatch.operators.trust import STATES, TARGETS, TTL_DNSKEY, trust_state

# What decides a resolver's state: an answer for one of the test domains with one of two return codes.
ANSWERS = [("valid", "NOERROR"), ("valid", "SERVFAIL"), ("bogus", "NOERROR"), ("bogus", "SERVFAIL")]
RUNS = tuple(range(1772496000, 1773792001, 86400))


def first_answers(probe_results: DataFrame, registry: DataFrame, excluded: DataFrame, width: int = 2 * TTL_DNSKEY) -> DataFrame:
    """When each answer that decides a resolver's state in a bucket was first downloaded:
    ``bucket, target, vp, valid_noerror, valid_servfail, bogus_noerror, bogus_servfail``."""
    chosen = registry.where((F.col("monitoring_goal") == "trustchain") & F.col("target").isin(TARGETS))
    answers = decode(attach_measurement(explode_responses(probe_results, keep=("fetched_at",)), chosen)).where("not malformed")
    answers = answers.select(bucket_start("ts", width).alias("bucket"), "target", "vp", "query_type", "return_code", "fetched_at")
    first = [F.min(F.when((F.col("query_type") == domain) & (F.col("return_code") == code), F.col("fetched_at")))
             .alias(f"{domain}_{code.lower()}") for domain, code in ANSWERS]
    return drop_excluded(answers, excluded).groupBy("bucket", "target", "vp").agg(*first)


def trust_corrections(answers: DataFrame, runs=RUNS, width: int = 2 * TTL_DNSKEY) -> DataFrame:
    """Every figure of a closed bucket that a run reports otherwise than the run before it.

    A run knows what was downloaded by then. A resolver's state can change only at the first run that
    knows one of its four deciding answers, so each resolver adds at most four steps to the figures of its
    bucket, and the reports of all runs come from one pass over the answers.
    """
    runs = sorted(set(runs))
    known = F.array(*[F.lit(run).cast("bigint") for run in runs])
    names = [f"{domain}_{code.lower()}" for domain, code in ANSWERS]

    def first_run(column: str) -> Column:
        return F.array_min(F.filter(known, lambda run: F.timestamp_seconds(run) >= F.col(column))).alias(column)

    at = answers.select("bucket", "target", *[first_run(name) for name in names])
    steps = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    # From each step to the next the resolver has one state: it joins that state's count, then leaves it.
    held = (at.withColumn("steps", steps).select("*", F.posexplode("steps").alias("i", "run"))
            .withColumn("until", F.get("steps", F.col("i") + 1))
            .select("bucket", "target", "run", "until",
                    *[F.when(F.col(name) <= F.col("run"), 1).otherwise(0).alias(name) for name in names])
            .withColumn("state", trust_state()).where(F.col("state").isin(STATES)))
    moves = (held.select("bucket", "target", "state", F.inline(F.array(
                F.struct(F.col("run").alias("run"), F.lit(1).alias("n")), F.struct(F.col("until").alias("run"), F.lit(-1).alias("n")))))
             .where("run is not null").groupBy("bucket", "target", "run")
             .agg(*[F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0)).alias(state) for state in STATES]))
    # One row for each run that changed a bucket: never more than the runs.
    order = Window.partitionBy("bucket", "target").orderBy("run")
    figures = moves.select("bucket", "target", "run", *[F.sum(state).over(order).alias(state) for state in STATES])
    total = sum(F.col(state) for state in STATES)
    figures = figures.select("bucket", "target", "run", F.inline(F.array(*[
        F.struct(F.lit(state).alias("state"), F.col(state).alias("probes"), percent(state, total).alias("share")) for state in STATES])))
    earlier = Window.partitionBy("bucket", "target", "state").orderBy("run")
    run_before = F.array_max(F.filter(known, lambda run: run < F.col("run")))
    return (figures.select("run", "bucket", "target", "state",
                           F.coalesce(F.lag("probes").over(earlier), F.lit(0)).alias("previous_probes"),
                           F.lag("share").over(earlier).alias("previous_share"), "probes", "share")
            .where((F.col("bucket") + width <= run_before)
                   & ((F.col("probes") != F.col("previous_probes")) | ~F.col("share").eqNullSafe(F.col("previous_share")))))
