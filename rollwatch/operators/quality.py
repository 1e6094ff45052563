"""Health of the raw data and of the stored facts: unreliable observers, repeated and late
downloads, gaps in measurement rounds, unregistered measurements, and exclusion entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwatch import schemas
from rollwatch.functions.columns import bucket_start, seconds_of
from rollwatch.operators.facts import OBSERVATIONS_CTE, REGISTRY_KEY, STORED_FACTS_SQL
from rollwatch.operators.joins import bounded_broadcast
from rollwatch.operators.responses import EXPLODE_RESPONSES_SQL, all_responses, decode, explode_responses

ROUND_WIDTHS = {"pubdelay": 300, "propdelay": 3600, "trustchain": 1800}


def vp_reliability(probe_results: DataFrame) -> DataFrame:
    """Per VP: responses, errors, responses without a message, unreadable messages and
    return codes of the readable ones. Responses without an address are skipped."""
    responses = (all_responses(probe_results, fields=("dst_addr", "error", "abuf"))
                 .where(F.col("dst_addr").isNotNull())
                 .select("vp", "error", "abuf"))
    decoded = decode(responses)
    readable = F.col("abuf").isNotNull() & ~F.coalesce(F.col("malformed"), F.lit(False))
    rc = F.col("return_code")
    return (decoded.groupBy("vp")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("error").isNotNull()).alias("errors"),
                 F.count_if(F.col("abuf").isNull()).alias("no_message"),
                 F.count_if(F.col("abuf").isNotNull() & F.col("malformed")).alias("malformed"),
                 F.count_if(readable & (rc == "NOERROR")).alias("noerror"),
                 F.count_if(readable & (rc == "SERVFAIL")).alias("servfail"),
                 F.count_if(readable & (rc == "REFUSED")).alias("refused"),
                 F.count_if(readable & ~rc.isin("NOERROR", "SERVFAIL", "REFUSED")).alias("other_code")))


def measurement_health(probe_results: DataFrame, registry: DataFrame) -> DataFrame:
    """Per measurement id in the raw results: volume, distinct results and probes, time span,
    late downloads (more than an hour after the result) and registration."""
    late = seconds_of("fetched_at") - F.col("timestamp") > 3600
    per_msm = (probe_results
               .groupBy("msm_id")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("prb_id", "timestamp").alias("results"),
                    F.count_distinct("prb_id").alias("probes"),
                    F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                    F.count_if(late).alias("late")))
    reg = bounded_broadcast(registry.select("msm_id", F.col("monitoring_goal").alias("goal")))
    return (per_msm.join(reg, "msm_id", "left")
            .select("msm_id", "goal", F.col("goal").isNotNull().alias("registered"), "rows", "results",
                    "probes", "first_ts", "last_ts", "late"))


def round_width() -> F.Column:
    return (F.when(F.col("monitoring_goal") == "pubdelay", F.lit(ROUND_WIDTHS["pubdelay"]))
            .when(F.col("monitoring_goal") == "propdelay", F.lit(ROUND_WIDTHS["propdelay"]))
            .when(F.col("monitoring_goal") == "trustchain", F.lit(ROUND_WIDTHS["trustchain"])))


def missing_rounds(probe_results: DataFrame, registry: DataFrame) -> DataFrame:
    """Rounds of each registered measurement, between its first and last round with results,
    in which no probe delivered a result. The round grid grows with the time span only."""
    reg = bounded_broadcast(registry.select("msm_id", "monitoring_goal").where(round_width().isNotNull())
                            .select("msm_id", round_width().alias("width")))
    present = (probe_results.select("msm_id", "timestamp").join(reg, "msm_id")
               .select("msm_id", "width", bucket_start("timestamp", F.col("width")).alias("round"))
               .distinct())
    span = present.groupBy("msm_id", "width").agg(F.min("round").alias("lo"), F.max("round").alias("hi"))
    grid = span.select("msm_id", F.explode(F.sequence("lo", "hi", F.col("width").cast("long"))).alias("round"))
    return grid.join(present.select("msm_id", "round"), ["msm_id", "round"], "left_anti")


def late_arrivals(probe_results: DataFrame) -> DataFrame:
    """Download delay per measurement against the five-minute refresh overlap."""
    delay = F.unix_seconds(F.col("fetched_at")) - F.col("timestamp")
    return (probe_results.select("msm_id", delay.alias("delay"))
            .groupBy("msm_id")
            .agg(F.count_if(F.col("delay") <= 300).alias("on_time"),
                 F.count_if((F.col("delay") > 300) & (F.col("delay") <= 3600)).alias("late"),
                 F.count_if(F.col("delay") > 3600).alias("very_late"),
                 F.max("delay").alias("max_delay")))


def duplicate_results(probe_results: DataFrame) -> DataFrame:
    """Exact repeats and re-downloads per measurement.

    Each row is reduced to its measurement, download time and a 256-bit digest of all else
    (nested values included, NULLs equal) before the first shuffle. Rows are grouped on these
    with their multiplicity, then without the download time; the last step counts per
    measurement. The digest spreads a hot measurement over all tasks.
    """
    cols = [f.name for f in schemas.PROBE_RESULTS.fields if f.name not in ("fetched_at", "msm_id")]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256))
    distinct_rows = (probe_results.select("msm_id", "fetched_at", digest.alias("digest"))
                     .groupBy("msm_id", "fetched_at", "digest").agg(F.count(F.lit(1)).alias("n")))
    distinct_results = (distinct_rows.groupBy("msm_id", "digest")
                        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")))
    return (distinct_results.groupBy("msm_id")
            .agg(F.sum("n").alias("rows"), F.sum("versions").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("distinct_results"))
            .select("msm_id", F.col("rows").cast("long").alias("rows"),
                    F.col("distinct_rows").cast("long").alias("distinct_rows"),
                    F.col("distinct_results").cast("long").alias("distinct_results"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
                    (F.col("distinct_rows") - F.col("distinct_results")).cast("long").alias("redownloads")))


def orphan_results(probe_results: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw results whose measurement id is not registered, per id."""
    return (probe_results.join(bounded_broadcast(registry.select("msm_id")), "msm_id", "left_anti")
            .groupBy("msm_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("prb_id").alias("probes"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def vp_inventory(probe_results: DataFrame) -> DataFrame:
    """Every VP seen in responses with a message: probe, address, IP version, active period."""
    return (explode_responses(probe_results)
            .groupBy("vp", "af")
            .agg(F.min("prb_id").alias("prb_id"), F.min("dst_addr").alias("address"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count_distinct("msm_id").alias("measurements")))


def strip_blanks(col) -> F.Column:
    """Text without leading and trailing spaces, tabs and newlines."""
    return F.regexp_replace(col, r"^[ \t\n]+|[ \t\n]+$", "")


def exclusion_audit(excluded: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored facts matched by each exclusion entry as written and as trimmed; NULL entries
    are summarised in one row."""
    entries = (excluded.where(F.col("vp").isNotNull()).select(F.col("vp").alias("entry")).distinct()
               .withColumn("trimmed", strip_blanks(F.col("entry"))))
    wanted = (entries.select(F.col("entry").alias("vp"))
              .unionByName(entries.select(F.col("trimmed").alias("vp"))).distinct())
    counts = facts.select("vp").join(wanted, "vp", "left_semi").groupBy("vp").agg(F.count(F.lit(1)).alias("n"))
    by_entry = counts.select(F.col("vp").alias("entry"), F.col("n").alias("facts"))
    by_trimmed = counts.select(F.col("vp").alias("trimmed"), F.col("n").alias("facts_if_trimmed"))
    listed = (entries.join(by_entry, "entry", "left").join(by_trimmed, "trimmed", "left")
              .select("entry", "trimmed", F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
                      F.coalesce("facts_if_trimmed", F.lit(0)).cast("long").alias("facts_if_trimmed")))
    nulls = (excluded.where(F.col("vp").isNull()).limit(1)
             .select(F.lit(None).cast("string").alias("entry"), F.lit(None).cast("string").alias("trimmed"),
                     F.lit(0).cast("long").alias("facts"), F.lit(0).cast("long").alias("facts_if_trimmed")))
    return listed.unionByName(nulls)


def exclusion_impact(facts: DataFrame, registry: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per goal and record: facts and VPs of registered measurements, and how many of them
    the exclusion set removes (exact match, NULL entries ignored)."""
    registered = facts.join(bounded_broadcast(registry.select(*REGISTRY_KEY)), REGISTRY_KEY, "left_semi")
    listed = (excluded.where(F.col("vp").isNotNull()).select("vp").distinct()
              .withColumn("is_excluded", F.lit(True)))
    flagged = (registered.select("monitoring_goal", "query_type", "vp").join(listed, "vp", "left")
               .withColumn("is_excluded", F.coalesce("is_excluded", F.lit(False))))
    return (flagged.groupBy(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"))
            .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("vp").alias("vps"),
                 F.count_if("is_excluded").alias("excluded_facts"),
                 F.count_distinct(F.when(F.col("is_excluded"), F.col("vp"))).alias("excluded_vps")))


def daily_fact_volume(facts: DataFrame) -> DataFrame:
    """Facts, VPs and measurements per goal, record type and UTC day."""
    day = F.to_date(F.timestamp_seconds("ts"))
    return (facts.groupBy("monitoring_goal", "query_type", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("vp").alias("vps"),
                 F.count_distinct("msm_id").alias("measurements")))


# Reference SQL (DuckDB).

MEASUREMENT_HEALTH_SQL = """
SELECT p.msm_id, m.monitoring_goal AS goal, m.msm_id IS NOT NULL AS registered, count(*) AS rows,
  count(DISTINCT (p.prb_id, p."timestamp")) AS results, count(DISTINCT p.prb_id) AS probes,
  min(p."timestamp") AS first_ts, max(p."timestamp") AS last_ts,
  count(*) FILTER (WHERE epoch_us(p.fetched_at) / 1e6 - p."timestamp" > 3600) AS late
FROM probe_results p LEFT JOIN measurements m USING (msm_id)
GROUP BY p.msm_id, m.monitoring_goal, m.msm_id
"""

MISSING_ROUNDS_SQL = """
WITH present AS (
  SELECT DISTINCT p.msm_id, w.width, p."timestamp" - p."timestamp" % w.width AS round
  FROM probe_results p JOIN measurements m USING (msm_id)
  JOIN (VALUES ('pubdelay', 300), ('propdelay', 3600), ('trustchain', 1800)) w(goal, width)
    ON w.goal = m.monitoring_goal),
spans AS (SELECT msm_id, width, min(round) AS lo, max(round) AS hi FROM present GROUP BY ALL)
SELECT s.msm_id, r.round
FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1, s.width)) AS round) r
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.msm_id = s.msm_id AND p.round = r.round)
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT msm_id, CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - "timestamp" AS delay
           FROM probe_results)
SELECT msm_id, count(*) FILTER (WHERE delay <= 300) AS on_time,
  count(*) FILTER (WHERE delay > 300 AND delay <= 3600) AS late,
  count(*) FILTER (WHERE delay > 3600) AS very_late, max(delay) AS max_delay
FROM d GROUP BY msm_id
"""

DUPLICATE_RESULTS_SQL = """
WITH rows AS (SELECT msm_id, count(*) AS rows FROM probe_results GROUP BY msm_id),
dr AS (SELECT msm_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM probe_results) GROUP BY msm_id),
dres AS (SELECT msm_id, count(*) AS distinct_results
         FROM (SELECT DISTINCT msm_id, prb_id, "timestamp", af, fw, src_addr, dst_addr, error, result, resultset
               FROM probe_results) GROUP BY msm_id)
SELECT msm_id, rows, distinct_rows, distinct_results, rows - distinct_rows AS exact_repeats,
  distinct_rows - distinct_results AS redownloads
FROM rows JOIN dr USING (msm_id) JOIN dres USING (msm_id)
"""

ORPHAN_RESULTS_SQL = """
SELECT msm_id, count(*) AS rows, count(DISTINCT prb_id) AS probes, min("timestamp") AS first_ts,
  max("timestamp") AS last_ts
FROM probe_results WHERE msm_id NOT IN (SELECT msm_id FROM measurements) GROUP BY msm_id
"""

VP_INVENTORY_SQL = f"""
WITH r AS ({EXPLODE_RESPONSES_SQL})
SELECT vp, af, min(prb_id) AS prb_id, min(dst_addr) AS address, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT msm_id) AS measurements
FROM r GROUP BY vp, af
"""

EXCLUSION_AUDIT_SQL = f"""
WITH facts AS ({STORED_FACTS_SQL}),
entries AS (
  SELECT DISTINCT vp AS entry, regexp_replace(vp, '^[ \\t\\n]+|[ \\t\\n]+$', '', 'g') AS trimmed
  FROM excluded_vps WHERE vp IS NOT NULL)
SELECT e.entry, e.trimmed,
  (SELECT count(*) FROM facts f WHERE f.vp = e.entry) AS facts,
  (SELECT count(*) FROM facts f WHERE f.vp = e.trimmed) AS facts_if_trimmed
FROM entries e
UNION ALL
SELECT NULL, NULL, 0, 0 WHERE EXISTS (SELECT 1 FROM excluded_vps WHERE vp IS NULL)
"""

EXCLUSION_IMPACT_SQL = f"""
WITH {OBSERVATIONS_CTE},
flagged AS (
  SELECT monitoring_goal, query_type, vp, vp IN (SELECT vp FROM excluded_vps WHERE vp IS NOT NULL) AS x
  FROM registered)
SELECT monitoring_goal AS goal, query_type AS record, count(*) AS facts, count(DISTINCT vp) AS vps,
  count(*) FILTER (WHERE x) AS excluded_facts, count(DISTINCT vp) FILTER (WHERE x) AS excluded_vps
FROM flagged GROUP BY ALL
"""

DAILY_FACT_VOLUME_SQL = f"""
WITH facts AS ({STORED_FACTS_SQL})
SELECT monitoring_goal, query_type, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS facts,
  count(DISTINCT vp) AS vps, count(DISTINCT msm_id) AS measurements
FROM facts GROUP BY ALL
"""


def address_class(address) -> F.Column:
    """Class of a resolver or server address written as text: 'loopback', 'link_local',
    'private' (RFC 1918 IPv4, unique-local IPv6), 'public', or 'invalid' when the text is
    not an IPv4 dotted quad or an IPv6 address. IPv6 letter case does not matter."""
    a = F.lower(F.trim(address))
    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    is_v4 = a.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$")
    is_v6 = a.contains(":") & a.rlike(r"^[0-9a-f:.]+$") & ~a.rlike(r":::") & (F.size(F.split(a, "::")) <= 2)
    return (F.when(is_v4 & a.rlike(r"^127\."), F.lit("loopback"))
            .when(is_v4 & a.rlike(r"^169\.254\."), F.lit("link_local"))
            .when(is_v4 & a.rlike(r"^(10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)"), F.lit("private"))
            .when(is_v4, F.lit("public"))
            .when(is_v6 & a.rlike(r"^(0*:)*:?0*1$") & ~a.rlike(r"[2-9a-f]"), F.lit("loopback"))
            .when(is_v6 & a.rlike(r"^fe[89ab][0-9a-f]?:"), F.lit("link_local"))
            .when(is_v6 & a.rlike(r"^f[cd][0-9a-f]{0,2}:"), F.lit("private"))
            .when(is_v6, F.lit("public"))
            .otherwise(F.lit("invalid")))


def resolver_address_classes(facts: DataFrame) -> DataFrame:
    """Per goal, IP version and address class of the resolver or server part of the VP:
    VPs and facts. Resolvers behind private, loopback or link-local addresses are probe-side
    forwarders, whose answers say little about public resolvers."""
    resolver = F.expr("substring(vp, instr(vp, '_') + 1)")
    per_vp = (facts.select("monitoring_goal", "target", "vp")
              .groupBy("monitoring_goal", "target", "vp").agg(F.count(F.lit(1)).alias("n")))
    return (per_vp.withColumn("address_class", address_class(resolver))
            .groupBy(F.col("monitoring_goal").alias("goal"), "target", "address_class")
            .agg(F.count(F.lit(1)).alias("vps"), F.sum("n").cast("long").alias("facts")))


def resolver_family_mismatch(facts: DataFrame) -> DataFrame:
    """Resolver VPs whose address family differs from their measurement's IP version (an
    IPv6 measurement answered through an IPv4 forwarder, or the reverse): one row per goal,
    target and VP with its facts and active period. Such answers say nothing about
    resolution over the measured family."""
    resolver = F.expr("substring(vp, instr(vp, '_') + 1)")
    family = F.when(resolver.contains(":"), F.lit("6")).otherwise(F.lit("4"))
    return (facts.where(F.col("target").isin("4", "6") & (family != F.col("target")))
            .groupBy(F.col("monitoring_goal").alias("goal"), "target", "vp")
            .agg(F.count(F.lit(1)).alias("facts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("resolver", F.expr("substring(vp, instr(vp, '_') + 1)"))
            .select("goal", "target", "vp", "resolver", "facts", "first_ts", "last_ts"))

RESOLVER_FAMILY_MISMATCH_SQL = f"""
WITH {OBSERVATIONS_CTE},
resolvers AS (
  SELECT monitoring_goal AS goal, target, vp, substr(vp, instr(vp, '_') + 1) AS resolver, ts
  FROM obs WHERE monitoring_goal IN ('propdelay', 'trustchain') AND target IN ('4', '6'))
SELECT goal, target, vp, resolver, count(*) AS facts, min(ts) AS first_ts, max(ts) AS last_ts
FROM resolvers
WHERE (CASE WHEN contains(resolver, ':') THEN '6' ELSE '4' END) <> target
GROUP BY goal, target, vp, resolver
"""
