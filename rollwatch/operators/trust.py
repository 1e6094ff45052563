"""Chain-of-trust analysis: which resolvers validate DNSSEC.

Each resolver VP queries a domain that validates and one that always fails validation. Per
time bucket of two DNSKEY TTLs, its answers are counted by test domain and return code, and
the four counts give its state: secure, insecure, bogus or inconsistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.functions.columns import bucket_start, percent
from rollwatch.operators.facts import OBSERVATIONS_CTE

TTL_DNSKEY = 3600
TARGETS = ["4", "6"]
STATES = ["secure", "insecure", "bogus"]


def return_code_matrix(obs: DataFrame, ttl_dnskey: int = TTL_DNSKEY) -> DataFrame:
    """Responses per (bucket, target, vp) by test domain and return code, 0 where absent.

    Codes other than NOERROR and SERVFAIL (REFUSED, NXDOMAIN, NULL, ...) go to ``other``;
    a VP with only such codes still gets a row.
    """
    width = 2 * ttl_dnskey
    qt, rc = F.col("query_type"), F.col("return_code")
    known = rc.isin("NOERROR", "SERVFAIL") & qt.isin("valid", "bogus")
    return (obs.select(bucket_start("ts", width).alias("bucket"), "target", "vp", qt.alias("query_type"),
                       rc.alias("return_code"))
            .groupBy("bucket", "target", "vp")
            .agg(F.count_if((qt == "valid") & (rc == "NOERROR")).alias("valid_noerror"),
                 F.count_if((qt == "valid") & (rc == "SERVFAIL")).alias("valid_servfail"),
                 F.count_if((qt == "bogus") & (rc == "NOERROR")).alias("bogus_noerror"),
                 F.count_if((qt == "bogus") & (rc == "SERVFAIL")).alias("bogus_servfail"),
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("other")))


def trust_state() -> F.Column:
    """The state of one matrix row; the ``other`` count never changes it."""
    vn, vs = F.col("valid_noerror"), F.col("valid_servfail")
    bn, bs = F.col("bogus_noerror"), F.col("bogus_servfail")
    return (F.when((vn > 0) & (vs == 0) & (bn == 0) & (bs > 0), F.lit("secure"))
            .when((vn > 0) & (vs == 0) & (bn > 0) & (bs == 0), F.lit("insecure"))
            .when((vn == 0) & (vs > 0) & (bn == 0) & (bs > 0), F.lit("bogus"))
            .otherwise(F.lit("inconsistent")))


def vp_trust_states(matrix: DataFrame) -> DataFrame:
    """State of each VP per bucket and IP version."""
    return matrix.select("bucket", "target", "vp", trust_state().alias("state"))


def trust_state_counts(states: DataFrame) -> DataFrame:
    """VPs per bucket x IP version x state (secure, insecure, bogus), 0 where none.

    Every bucket of the input gets all six rows, including buckets where every VP is
    inconsistent; inconsistent VPs are not counted. VPs are unique per (bucket, target) in
    the state table, so a plain count is a distinct count. All six are counted in one
    aggregation per bucket, which reads the states once.
    """
    cells = [(t, s) for t in TARGETS for s in STATES]
    counts = [F.count_if((F.col("target") == t) & (F.col("state") == s)).alias(f"{t}_{s}") for t, s in cells]
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(s).alias("state"), F.col(f"{t}_{s}").alias("probes"))
                     for t, s in cells])
    return states.groupBy("bucket").agg(*counts).select("bucket", F.inline(rows))


def trust_state_shares(counts: DataFrame) -> DataFrame:
    """Each state's percentage of the classified VPs of its bucket and IP version.

    The window holds the three state rows of one (bucket, target), so it never grows.
    """
    total = F.sum("probes").over(Window.partitionBy("bucket", "target"))
    return counts.select("bucket", "target", "state", "probes", percent("probes", total).alias("share"))


def trust_coverage(matrix: DataFrame) -> DataFrame:
    """Whether the data span enough buckets (at least two) to classify resolvers."""
    return (matrix.agg(F.count_distinct("bucket").alias("buckets"), F.count_distinct("vp").alias("vps"))
            .select(F.coalesce("buckets", F.lit(0)).cast("long").alias("buckets"),
                    F.coalesce("vps", F.lit(0)).cast("long").alias("vps"),
                    (F.coalesce("buckets", F.lit(0)) >= 2).alias("enough")))


def has_enough_buckets(matrix: DataFrame) -> bool:
    """True when the matrix spans at least two buckets (a two-row probe, not a full count)."""
    return matrix.select("bucket").distinct().limit(2).count() >= 2


def ground_truth_vps(states: DataFrame, complete: DataFrame | None = None) -> DataFrame:
    """VPs that are bogus or inconsistent in any bucket on either IP version.

    By default one bad bucket is enough, even a partial bucket at the edge of the range that
    holds answers for only one test domain. Passing ``complete`` (the buckets of
    :func:`complete_buckets`) considers only buckets in which both domains were answered.
    """
    failing = states.where(F.col("state").isin("bogus", "inconsistent"))
    if complete is not None:
        failing = failing.join(complete, ["bucket", "target"], "left_semi")
    return failing.select("vp").distinct()


def complete_buckets(obs: DataFrame, ttl_dnskey: int = TTL_DNSKEY) -> DataFrame:
    """(bucket, target) in which both the validating and the failing test domain have at
    least one response."""
    return (obs.select(bucket_start("ts", 2 * ttl_dnskey).alias("bucket"), "target", "query_type")
            .where(F.col("query_type").isin("valid", "bogus"))
            .groupBy("bucket", "target")
            .agg(F.count_distinct("query_type").alias("domains"))
            .where(F.col("domains") == 2)
            .select("bucket", "target"))


def resolver_trust_summary(states: DataFrame) -> DataFrame:
    """States per resolver address (the VP text after its first '_', as written), across all probes."""
    after_first = F.expr("substring(vp, instr(vp, '_') + 1)")
    return (states
            .select(after_first.alias("resolver"), "target", "state", "vp")
            .groupBy("resolver", "target", "state")
            .agg(F.count_distinct("vp").alias("vps"), F.count(F.lit(1)).alias("rows")))


def vp_state_changes(states: DataFrame) -> DataFrame:
    """Every change of a VP's state from one of its classified buckets to the next.

    The window is one VP on one IP version, ordered by bucket: its size is bounded by the
    number of buckets in the range.
    """
    w = Window.partitionBy("vp", "target").orderBy("bucket")
    return (states.select("vp", "target", "bucket", "state",
                          F.lag("bucket").over(w).alias("previous_bucket"),
                          F.lag("state").over(w).alias("previous_state"))
            .where(F.col("previous_state").isNotNull() & (F.col("state") != F.col("previous_state"))))


def bogus_incidents(shares: DataFrame, threshold: float = 25.0, width: int = 2 * TTL_DNSKEY) -> DataFrame:
    """Maximal runs of consecutive buckets (exactly ``width`` apart) in which the bogus share
    of an IP version stays above ``threshold``; a NULL share is not hot.

    Runs are found with the gaps-and-islands rule: within hot buckets of one target,
    ``bucket / width - row_number`` is constant along a run.
    """
    hot = shares.where((F.col("state") == "bogus") & (F.col("share") > threshold))
    step = F.floor(F.col("bucket") / F.lit(width)).cast("long")
    offset = F.pmod(F.col("bucket"), F.lit(width))
    islands = hot.select("target", "bucket", "share", offset.alias("offset"),
                         (step - F.row_number().over(Window.partitionBy("target", offset).orderBy("bucket"))).alias("run"))
    return (islands.groupBy("target", "offset", "run")
            .agg(F.min("bucket").alias("start_bucket"), F.max("bucket").alias("end_bucket"),
                 F.count(F.lit(1)).alias("buckets"), F.max("share").alias("peak_share"))
            .select("target", "start_bucket", "end_bucket", "buckets", "peak_share"))


# Reference SQL (DuckDB).

TRUST_STATES_CTE = f"""
{OBSERVATIONS_CTE},
matrix AS (
  SELECT ts - ts % 7200 AS bucket, target, vp,
    count(*) FILTER (WHERE query_type = 'valid' AND return_code = 'NOERROR') AS valid_noerror,
    count(*) FILTER (WHERE query_type = 'valid' AND return_code = 'SERVFAIL') AS valid_servfail,
    count(*) FILTER (WHERE query_type = 'bogus' AND return_code = 'NOERROR') AS bogus_noerror,
    count(*) FILTER (WHERE query_type = 'bogus' AND return_code = 'SERVFAIL') AS bogus_servfail,
    count(*) FILTER (WHERE NOT COALESCE(query_type IN ('valid', 'bogus')
                                        AND return_code IN ('NOERROR', 'SERVFAIL'), false)) AS other
  FROM obs WHERE monitoring_goal = 'trustchain' GROUP BY ALL),
states AS (
  SELECT bucket, target, vp,
    CASE WHEN valid_noerror > 0 AND valid_servfail = 0 AND bogus_noerror = 0 AND bogus_servfail > 0 THEN 'secure'
         WHEN valid_noerror > 0 AND valid_servfail = 0 AND bogus_noerror > 0 AND bogus_servfail = 0 THEN 'insecure'
         WHEN valid_noerror = 0 AND valid_servfail > 0 AND bogus_noerror = 0 AND bogus_servfail > 0 THEN 'bogus'
         ELSE 'inconsistent' END AS state
  FROM matrix),
counts AS (
  SELECT g.bucket, g.target, g.state, COALESCE(c.probes, 0) AS probes
  FROM (SELECT b.bucket, t.target, s.state
        FROM (SELECT DISTINCT bucket FROM states) b, (VALUES ('4'), ('6')) t(target),
             (VALUES ('secure'), ('insecure'), ('bogus')) s(state)) g
  LEFT JOIN (SELECT bucket, target, state, count(*) AS probes FROM states
             WHERE state <> 'inconsistent' GROUP BY ALL) c
    ON c.bucket = g.bucket AND c.target = g.target AND c.state = g.state),
shares AS (
  SELECT bucket, target, state, probes,
    round_even(CAST(probes AS DOUBLE) / NULLIF(sum(probes) OVER (PARTITION BY bucket, target), 0)
               * 100.0 * 100.0, 0) / 100.0 AS share
  FROM counts)
"""

RETURN_CODE_MATRIX_SQL = f"WITH {TRUST_STATES_CTE} SELECT * FROM matrix"
VP_TRUST_STATES_SQL = f"WITH {TRUST_STATES_CTE} SELECT * FROM states"
TRUST_STATE_COUNTS_SQL = f"WITH {TRUST_STATES_CTE} SELECT * FROM counts"
TRUST_STATE_SHARES_SQL = f"WITH {TRUST_STATES_CTE} SELECT * FROM shares"

TRUST_COVERAGE_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT count(DISTINCT bucket) AS buckets, count(DISTINCT vp) AS vps, count(DISTINCT bucket) >= 2 AS enough
FROM matrix
"""

GROUND_TRUTH_VPS_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT DISTINCT vp FROM states WHERE state IN ('bogus', 'inconsistent')
"""

RESOLVER_TRUST_SUMMARY_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT substr(vp, instr(vp, '_') + 1) AS resolver, target, state, count(DISTINCT vp) AS vps, count(*) AS rows
FROM states GROUP BY ALL
"""

VP_STATE_CHANGES_SQL = f"""
WITH {TRUST_STATES_CTE},
ordered AS (
  SELECT vp, target, bucket, state,
    lag(bucket) OVER (PARTITION BY vp, target ORDER BY bucket) AS previous_bucket,
    lag(state) OVER (PARTITION BY vp, target ORDER BY bucket) AS previous_state
  FROM states)
SELECT * FROM ordered WHERE previous_state IS NOT NULL AND state <> previous_state
"""

BOGUS_INCIDENTS_SQL = f"""
WITH {TRUST_STATES_CTE},
hot AS (
  SELECT target, bucket, share,
    bucket // 7200 - row_number() OVER (PARTITION BY target ORDER BY bucket) AS run
  FROM shares WHERE state = 'bogus' AND share > 25.0)
SELECT target, min(bucket) AS start_bucket, max(bucket) AS end_bucket, count(*) AS buckets,
  max(share) AS peak_share
FROM hot GROUP BY target, run
"""

TRUSTCHAIN_REPORT_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT * FROM shares WHERE (SELECT count(DISTINCT bucket) FROM matrix) >= 2
"""

MERGE_EXCLUSIONS_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT vp FROM excluded_vps
UNION ALL
SELECT DISTINCT vp FROM states
WHERE state IN ('bogus', 'inconsistent')
  AND vp NOT IN (SELECT vp FROM excluded_vps WHERE vp IS NOT NULL)
"""

# A VP's state depends on its own facts only, so removing VPs never turns another VP bogus:
# the first round adds every failing VP and the second adds none.
EXCLUSION_FIXPOINT_SQL = f"""
WITH {TRUST_STATES_CTE}
SELECT DISTINCT vp, 1 AS round FROM states
WHERE state IN ('bogus', 'inconsistent') AND (SELECT count(DISTINCT bucket) FROM matrix) >= 2
"""
