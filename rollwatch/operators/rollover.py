"""Judging key rollovers: how fast a new key spread, whether DS and key were swapped in a safe
order, and whether a failing resolver was broken by the rollover.

Input are key sightings: ``goal, record, target, ts, vp, key_class, key_tag``, one row per key a
vantage point saw at a time. They are first reduced to one row per server and key; only resolver
sightings stay large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.functions.columns import key_class
from rollwatch.operators.joins import bounded_broadcast

KEY = ["record", "key_class", "key_tag"]
TTL = 3600


def key_sightings(obs: DataFrame) -> DataFrame:
    """Facts that name a key and a vantage point, with the key's class."""
    return (obs.where(F.col("key_tag").isNotNull() & F.col("vp").isNotNull())
            .select(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"), "target", "ts", "vp",
                    key_class("flags").alias("key_class"), "key_tag"))


def served_spans(published: DataFrame) -> DataFrame:
    """Per server and key its first and last sighting, with the server's own first and last
    sighting of that record (``target_first``, ``target_last``)."""
    spans = published.groupBy("target", *KEY).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    server = Window.partitionBy("target", "record")
    return (spans.withColumn("target_first", F.min("first").over(server))
            .withColumn("target_last", F.max("last").over(server)))


def published_keys(sightings: DataFrame) -> DataFrame:
    """Per published key its first publication and, once every server has dropped it, its last one."""
    return (served_spans(sightings.where("goal = 'pubdelay'")).groupBy(*KEY)
            .agg(F.min("first").alias("published"),
                 F.when(F.bool_and(F.col("target_last") > F.col("last")), F.max("last")).alias("withdrawn")))


def resolver_answers(sightings: DataFrame, keys: DataFrame, by: list[str]) -> DataFrame:
    """Per key and resolver (``by``) that answered for the record while the key was published: its first
    answer with the key (``returned``, NULL if none) and its last answer (``answered``).

    The keys of a zone are few; each resolver answer meets those of its record, and is reduced to
    one row per key and resolver before anything is shuffled.
    """
    key = bounded_broadcast(keys.select("record", F.col("key_class").alias("c"), F.col("key_tag").alias("t"),
                                        "published", "withdrawn"))
    returned = F.when((F.col("key_class") == F.col("c")) & (F.col("key_tag") == F.col("t")), F.col("ts"))
    return (sightings.where("goal = 'propdelay'").join(key, "record")
            .where((F.col("ts") >= F.col("published")) & (F.col("withdrawn").isNull() | (F.col("ts") <= F.col("withdrawn"))))
            .groupBy("record", F.col("c").alias("key_class"), F.col("t").alias("key_tag"), "published", *by)
            .agg(F.min(returned).alias("returned"), F.max("ts").alias("answered")))


def key_rollover_phases(sightings: DataFrame) -> DataFrame:
    """Three rows per published key: when it was published, when every resolver had returned it,
    and when every server had withdrawn it (NULL while not reached).

    Only resolvers that answered for the record while the key was published count; ``pending`` is
    the number of them that never returned the key in that time.
    """
    keys = published_keys(sightings)
    spread = (resolver_answers(sightings, keys, ["vp"]).groupBy(*KEY)
              .agg(F.max("returned").alias("latest"), F.count_if(F.col("returned").isNull()).alias("pending")))
    pending = F.coalesce("pending", F.lit(0))
    steps = [("published", F.col("published"), F.lit(None)), ("withdrawn", F.col("withdrawn"), F.lit(None)),
             ("propagated", F.when(pending == 0, F.col("latest")), pending)]
    rows = F.array(*[F.struct(F.lit(step).alias("step"), ts.alias("ts"), (ts - F.col("published")).alias("seconds"),
                              waiting.cast("long").alias("pending")) for step, ts, waiting in steps])
    return keys.join(spread, KEY, "left").select(*KEY, "published", F.inline(rows)).drop("published")


def propagation_survival(sightings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of resolvers that still wait for a published key.

    A resolver that stopped answering before it returned the key is censored: it counts as at risk up to its
    last answer and never as updated. One row per key, IP version and time at which resolvers updated.
    """
    series = ["record", "target", "key_class", "key_tag"]
    times = (resolver_answers(sightings, published_keys(sightings), ["target", "vp"])
             .groupBy(*series, (F.coalesce("returned", "answered") - F.col("published")).alias("seconds"))
             .agg(F.count("*").alias("leaving"), F.count("returned").alias("updated")))
    later = Window.partitionBy(*series).orderBy(F.desc("seconds")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(*series).orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (times.withColumn("at_risk", F.sum("leaving").over(later)).where("updated > 0")
            .withColumn("waiting", F.product(1 - F.col("updated") / F.col("at_risk")).over(so_far))
            .select(*series, "seconds", "at_risk", "updated", "waiting"))


def incident_causes(incidents: DataFrame, changes: DataFrame, ttl: int = TTL, width: int = 2 * TTL) -> DataFrame:
    """Each incident of bogus resolvers with the key-set changes of any server from one TTL before its first
    bucket to the end of that bucket; an incident without any has one row of nulls.

    Time is cut into bins as long as that period. A change lies in one bin and an incident touches at most two,
    so they meet in an equi-join.
    """
    bin_ = lambda time: F.floor(time / F.lit(ttl + width))
    start = F.col("start_bucket")
    near = (incidents.select("target", "start_bucket", F.explode(F.sequence(bin_(start - ttl), bin_(start + width - 1))).alias("bin"))
            .join(changes.select("record", F.col("target").alias("server"), F.col("bucket").alias("change_bucket"), "added", "removed",
                                 bin_(F.col("bucket")).alias("bin")), "bin")
            .where((F.col("change_bucket") >= start - ttl) & (F.col("change_bucket") < start + width)).drop("bin"))
    return (incidents.select("target", "start_bucket", "end_bucket", "peak_share").join(near, ["target", "start_bucket"], "left"))


def ds_swap_safety(sightings: DataFrame, ttl: int = TTL) -> DataFrame:
    """Per key with a DS, whether the DS came before every cache could hold the key
    (``ds_early``), or a server dropped the key before caches had lost the DS (``key_early``)."""
    spans = served_spans(sightings.where("goal = 'pubdelay'"))
    added = F.when(F.col("first") > F.col("target_first"), F.col("first"))
    dropped = F.when(F.col("last") < F.col("target_last"), F.col("last"))
    ds = (spans.where("record = 'ds' AND key_class = 'DS'").groupBy("key_tag")
          .agg(F.min(added).alias("ds_added"),
               F.when(F.bool_and(dropped.isNotNull()), F.max(dropped)).alias("ds_removed")))
    ksk = (spans.where("record = 'dnskey' AND key_class = '257'").groupBy("key_tag")
           .agg(F.max(added).alias("key_everywhere"), F.min(dropped).alias("key_removed"), F.count("*").alias("having")))
    servers = spans.where("record = 'dnskey'").agg(F.count_distinct("target")).first()[0]
    somewhere_missing = F.coalesce("having", F.lit(0)) < servers
    ds_early = F.col("ds_added").isNotNull() & (
        somewhere_missing | F.coalesce(F.col("ds_added") < F.col("key_everywhere") + ttl, F.lit(False)))
    key_early = F.col("key_removed").isNotNull() & (
        F.col("ds_removed").isNull() | (F.col("key_removed") < F.col("ds_removed") + ttl))
    return (ds.join(ksk, "key_tag", "left")
            .select("key_tag", "key_everywhere", "ds_added", ds_early.alias("ds_early"), "ds_removed", "key_removed",
                    F.coalesce(key_early, F.lit(False)).alias("key_early")))


def bogus_diagnosis(states: DataFrame, sightings: DataFrame, width: int = 2 * TTL) -> DataFrame:
    """Why each bogus resolver fails: the DS records it last returned match none of its key-signing
    keys (``broken_chain``), they do match (``other``), or it returned none (``unknown``).

    Bogus buckets and key answers are put in one order per resolver, so that each bucket finds the
    last answers before its end in a single pass over that resolver's own rows.
    """
    tags = lambda record, cls: F.when(F.col("record") == record, F.struct("ts", F.array_sort(F.collect_set(
        F.when(F.col("key_class") == cls, F.col("key_tag")))).alias("tags")))
    answers = (sightings.where("goal = 'propdelay'").groupBy("vp", "record", "ts")
               .agg(tags("ds", "DS").alias("ds"), tags("dnskey", "257").alias("dnskey"))
               .select("vp", F.col("ts").alias("at"), F.lit(1).alias("kind"), "ds", "dnskey"))
    bogus = (states.where("state = 'bogus' AND vp IS NOT NULL")
             .select("vp", (F.col("bucket") + width).alias("at"), F.lit(0).alias("kind"), "bucket", "target"))
    so_far = Window.partitionBy("vp").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (answers.unionByName(bogus, allowMissingColumns=True)
             .withColumn("ds", F.last("ds", ignorenulls=True).over(so_far))
             .withColumn("dnskey", F.last("dnskey", ignorenulls=True).over(so_far))
             .where("kind = 0"))
    cause = (F.when(F.col("ds").isNull() | F.col("dnskey").isNull(), "unknown")
             .when(~F.arrays_overlap("ds.tags", "dnskey.tags"), "broken_chain").otherwise("other"))
    return found.select("bucket", "target", "vp", F.col("ds.ts").alias("ds_ts"), F.col("ds.tags").alias("ds_tags"),
                        F.col("dnskey.ts").alias("dnskey_ts"), F.col("dnskey.tags").alias("ksk_tags"), cause.alias("cause"))
