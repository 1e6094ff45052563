"""The fact store, the measurement registry and the exclusion set, as DataFrame operations.

Facts are compared on all eleven columns with NULLs equal; grouping and ``distinct`` give
exactly that comparison, planned as hash aggregates that Spark partitions on the fact columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwatch import schemas
from rollwatch.functions.columns import encode_payload, is_json_object, parse_payload
from rollwatch.operators.joins import bounded_broadcast

GOALS = ("pubdelay", "propdelay", "trustchain")
KEY_RECORDS = ("dnskey", "ds")
REGISTRY_KEY = ["msm_id", "monitoring_goal", "query_type", "target"]


def check_goal(goal: str, record: str | None = None) -> None:
    """Reject goals and record types the analyses do not know."""
    if goal not in GOALS:
        raise ValueError(f"unknown monitoring goal {goal!r}; expected one of {GOALS}")
    if goal != "trustchain" and record is not None and record not in KEY_RECORDS:
        raise ValueError(f"unknown record {record!r}; expected one of {KEY_RECORDS}")


def stored_facts(measurement_data: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse the exported fact store into typed facts, each fact once.

    The JSON payload becomes the five payload columns (field order and spacing do not
    matter, missing fields are NULL); rows whose payload is not a JSON object are dropped.
    With ``dedupe=False`` repeated facts are kept: for consumers that only take minima,
    maxima or distinct counts this saves a shuffle of the whole store.
    """
    facts = (measurement_data
             .where(is_json_object("vals"))
             .select(*schemas.FACT_KEY, parse_payload("vals").alias("p"))
             .select(*schemas.FACT_KEY, *[F.col(f"p.{c}").alias(c) for c in schemas.PAYLOAD_COLUMNS]))
    return facts.distinct() if dedupe else facts


def select_measurements(registry: DataFrame, goal: str, record: str | None = None,
                        running_only: bool = False) -> DataFrame:
    """Registered measurements of one goal and record (the record is ignored for the trust chain)."""
    check_goal(goal, record)
    cond = F.col("monitoring_goal") == goal
    if goal != "trustchain" and record is not None:
        cond = cond & (F.col("query_type") == record)
    if running_only:
        cond = cond & F.col("running")
    return registry.where(cond).select("msm_id", "monitoring_goal", "query_type", "target", "ts")


def drop_excluded(facts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove facts of excluded VPs; the comparison is exact and NULL entries are ignored.

    The exclusion set grows with the probe population, so the join strategy is left to the
    planner (adaptive execution broadcasts it when its measured size is small).
    """
    return facts.join(excluded.where(F.col("vp").isNotNull()).select("vp"), "vp", "left_anti")


def goal_condition(goal: str | list[str], records: list[str] | None) -> F.Column:
    """Rows of one goal or several and, except for the trust chain, of the given record types."""
    if not isinstance(goal, str):
        return reduce(or_, [goal_condition(g, records) for g in goal])
    cond = F.col("monitoring_goal") == goal
    if goal != "trustchain" and records is not None:
        cond = cond & F.col("query_type").isin(records)
    return cond


def observations(facts: DataFrame, registry: DataFrame, excluded: DataFrame | None, goal: str | list[str],
                 records: Iterable[str] | str | None = None, start: int | None = None,
                 stop: int | None = None) -> DataFrame:
    """Facts of the selected measurements in ``start <= ts <= stop``, without excluded VPs.
    Several goals are read in one scan.

    ``records`` is one record type, several, or None for all (the trust chain ignores it).
    A fact belongs to a measurement when msm_id, goal, query type and target all match. The
    goal, record and time filters reach the fact scan; the selected registry rows are
    broadcast for the match.
    """
    if isinstance(records, str):
        records = [records]
    records = list(records) if records is not None else None
    for one in [goal] if isinstance(goal, str) else goal:
        for record in records or [None]:
            check_goal(one, record)
    cond = goal_condition(goal, records)
    if start is not None:
        cond = cond & (F.col("ts") >= start)
    if stop is not None:
        cond = cond & (F.col("ts") <= stop)
    chosen = registry.where(goal_condition(goal, records)).select(*REGISTRY_KEY)
    selected = facts.where(cond).join(bounded_broadcast(chosen), REGISTRY_KEY, "left_semi")
    if excluded is not None:
        selected = drop_excluded(selected, excluded)
    return selected.select(*schemas.FACT_COLUMNS)


def union_observations(*parts: DataFrame) -> DataFrame:
    """UNION ALL of fact tables, matching columns by name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def new_facts(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct candidate facts that the store does not hold (all columns, NULLs equal).

    Both sides are grouped together by hash: a join on eleven columns that may be NULL would have to
    sort them as soon as the store is too large to broadcast."""
    cols = schemas.FACT_COLUMNS
    both = (candidates.select(*cols, F.lit(False).alias("stored"))
            .unionByName(store.select(*cols, F.lit(True).alias("stored"))))
    return both.groupBy(*cols).agg(F.max("stored").alias("stored")).where(~F.col("stored")).select(*cols)


def append_observations(store: DataFrame, facts: DataFrame) -> DataFrame:
    """The store after appending ``facts``: every stored and new fact, each once."""
    cols = schemas.FACT_COLUMNS
    return store.select(*cols).unionByName(facts.select(*cols)).distinct()


def export_form(facts: DataFrame) -> DataFrame:
    """Facts in the import and export form, the payload written as JSON text."""
    return facts.select(*schemas.FACT_KEY, encode_payload().alias("vals"))


def high_water_marks(registry: DataFrame, facts: DataFrame) -> DataFrame:
    """Per registered measurement, the latest stored fact time at or after its registration."""
    reg = registry.select(*REGISTRY_KEY, F.col("ts").alias("registered_ts"))
    latest = (facts.select(*REGISTRY_KEY, "ts")
              .join(bounded_broadcast(reg), REGISTRY_KEY)
              .where(F.col("ts") >= F.col("registered_ts"))
              .groupBy("msm_id")
              .agg(F.max("ts").alias("latest_ts")))
    return (registry.select("msm_id", F.col("ts").alias("registered_ts"))
            .join(latest, "msm_id", "left")
            .select("msm_id", "registered_ts", "latest_ts"))


def refresh_ranges(marks: DataFrame, stop, lookback: int = 300) -> DataFrame:
    """Result times to load next per measurement (inclusive), or NULLs when up to date.

    From registration when nothing is stored; from ``latest - lookback`` when the latest
    stored result is before ``stop``; nothing otherwise. ``stop`` is a number or a column.
    """
    stop_col = stop if not isinstance(stop, (int, float)) else F.lit(int(stop))
    load_from = (F.when(F.col("latest_ts").isNull(), F.col("registered_ts"))
                 .when(F.col("latest_ts") < stop_col, F.col("latest_ts") - lookback))
    load_to = F.when(F.col("latest_ts").isNull() | (F.col("latest_ts") < stop_col), stop_col)
    return marks.select("msm_id", "latest_ts", load_from.cast("long").alias("load_from"),
                        load_to.cast("long").alias("load_to"))


def load_ranges(probe_results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Raw results inside their measurement's load range (both ends inclusive).

    The earliest and latest time of all ranges (two numbers) are pushed down to the scan, so a
    refresh reads only files and row groups that can hold new results. The ranges hold one row
    per registered measurement and are broadcast; the exact range test runs next to the scan,
    before any message is decoded.
    """
    r = ranges.where(F.col("load_from").isNotNull()).select("msm_id", "load_from", "load_to")
    first, last = r.agg(F.min("load_from"), F.max("load_to")).first()
    if first is None:
        return probe_results.where("false")
    return (probe_results.where(F.col("timestamp").between(first, last)).join(bounded_broadcast(r), "msm_id")
            .where(F.col("timestamp").between(F.col("load_from"), F.col("load_to")))
            .drop("load_from", "load_to"))


def register_measurements(registry: DataFrame, new: DataFrame, now: int) -> DataFrame:
    """The registry after adding new measurements as running, stamped ``now``; an msm_id
    already present keeps its row. ``new`` has msm_id, monitoring_goal, query_type, target."""
    added = (new.select("msm_id", "monitoring_goal", "query_type", "target")
             .dropDuplicates(["msm_id"])
             .join(registry.select("msm_id"), "msm_id", "left_anti")
             .select("msm_id", "monitoring_goal", "query_type", "target",
                     F.lit(now).cast("long").alias("ts"), F.lit(True).alias("running")))
    return registry.select(*[f.name for f in schemas.MEASUREMENTS.fields]).unionByName(added)


def stop_measurements(registry: DataFrame, goal: str, record: str | None = None) -> DataFrame:
    """The whole registry with ``running`` cleared on the running measurements of one goal
    and record (the record is ignored for the trust chain)."""
    check_goal(goal, record)
    hit = F.col("monitoring_goal") == goal
    if goal != "trustchain" and record is not None:
        hit = hit & (F.col("query_type") == record)
    return registry.withColumn("running", F.when(hit, F.lit(False)).otherwise(F.col("running")))


def oldest_measurement(registry: DataFrame) -> DataFrame:
    """The measurement registered first; ties go to the smallest msm_id."""
    return registry.orderBy("ts", "msm_id").limit(1).select("msm_id", "ts")


def merge_exclusions(excluded: DataFrame, new_vps: DataFrame) -> DataFrame:
    """The exclusion set with new VPs added: existing entries stay as they are (NULL, padded
    and repeated ones included); a new VP equal to no entry is added once."""
    existing = excluded.where(F.col("vp").isNotNull()).select("vp")
    added = (new_vps.where(F.col("vp").isNotNull()).select("vp").distinct()
             .join(existing, "vp", "left_anti"))
    return excluded.select("vp").unionByName(added)


def nameserver_addresses(nameservers: DataFrame) -> DataFrame:
    """One row per configured name server address, with IP version and the record type
    measured against it (DNSKEY at the zone's servers, DS at the parent's)."""
    pieces = F.split(F.coalesce(F.col("addresses"), F.lit("")), r"[,\s]+")
    return (nameservers
            .select("role", "ns_name", F.explode(pieces).alias("address"))
            .withColumn("address", F.trim(F.col("address")))
            .where(F.col("address") != "")
            .distinct()
            .select("role", "ns_name", "address",
                    F.when(F.col("address").contains(":"), F.lit(6)).otherwise(F.lit(4)).alias("af"),
                    F.when(F.col("role") == "child", F.lit("dnskey"))
                    .when(F.col("role") == "parent", F.lit("ds")).alias("record")))


# Reference SQL (DuckDB, over the tables registered as views under their names). The CTEs
# below are shared by the reference SQL of the analyses.

# Typed facts of the exported store: payload fields by name, non-objects dropped, each fact once.
STORED_FACTS_SQL = """
SELECT DISTINCT msm_id, monitoring_goal, query_type, target, ts, vp,
  CAST(CASE WHEN json_type(vals, '$.algorithm') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(vals, '$.algorithm') END AS INTEGER) AS algorithm,
  CAST(CASE WHEN json_type(vals, '$.protocol') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(vals, '$.protocol') END AS INTEGER) AS protocol,
  CAST(CASE WHEN json_type(vals, '$.flags') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(vals, '$.flags') END AS INTEGER) AS flags,
  CAST(CASE WHEN json_type(vals, '$.key_tag') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(vals, '$.key_tag') END AS INTEGER) AS key_tag,
  CASE WHEN json_type(vals, '$.return_code') <> 'NULL'
       THEN json_extract_string(vals, '$.return_code') END AS return_code
FROM measurement_data
WHERE json_valid(vals) AND json_type(vals) = 'OBJECT'
"""

# facts: the stored facts; obs: facts of registered measurements without excluded VPs.
OBSERVATIONS_CTE = f"""
facts AS ({STORED_FACTS_SQL}),
registered AS (
  SELECT f.* FROM facts f
  WHERE EXISTS (SELECT 1 FROM measurements m
                WHERE m.msm_id = f.msm_id AND m.monitoring_goal = f.monitoring_goal
                  AND m.query_type = f.query_type AND m.target = f.target)),
obs AS (
  SELECT r.* FROM registered r
  WHERE NOT EXISTS (SELECT 1 FROM excluded_vps e WHERE e.vp = r.vp))
"""

SELECT_MEASUREMENTS_SQL = """
SELECT msm_id, monitoring_goal, query_type, target, ts FROM measurements
WHERE monitoring_goal = 'pubdelay' AND query_type = 'dnskey'
"""

OBSERVATIONS_IN_RANGE_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT * FROM obs
WHERE monitoring_goal = 'propdelay' AND query_type = 'dnskey' AND ts BETWEEN 1772668800 AND 1772755199
"""

HIGH_WATER_MARKS_SQL = f"""
WITH facts AS ({STORED_FACTS_SQL})
SELECT m.msm_id, m.ts AS registered_ts,
  (SELECT max(f.ts) FROM facts f
   WHERE f.msm_id = m.msm_id AND f.monitoring_goal = m.monitoring_goal AND f.query_type = m.query_type
     AND f.target = m.target AND f.ts >= m.ts) AS latest_ts
FROM measurements m
"""

REFRESH_RANGES_SQL = f"""
WITH marks AS ({HIGH_WATER_MARKS_SQL}),
stop AS (SELECT max("timestamp") AS stop FROM probe_results)
SELECT msm_id, latest_ts,
  CASE WHEN latest_ts IS NULL THEN registered_ts WHEN latest_ts < stop THEN latest_ts - 300 END AS load_from,
  CASE WHEN latest_ts IS NULL OR latest_ts < stop THEN stop END AS load_to
FROM marks, stop
"""

OLDEST_MEASUREMENT_SQL = """
SELECT msm_id, ts FROM measurements ORDER BY ts, msm_id LIMIT 1
"""

NAMESERVER_ADDRESSES_SQL = """
SELECT DISTINCT role, ns_name, address,
  CASE WHEN contains(address, ':') THEN 6 ELSE 4 END AS af,
  CASE role WHEN 'child' THEN 'dnskey' WHEN 'parent' THEN 'ds' END AS record
FROM (SELECT role, ns_name, trim(unnest(regexp_split_to_array(addresses, '[,\\s]+'))) AS address
      FROM nameservers WHERE addresses IS NOT NULL)
WHERE address <> ''
"""

REGISTER_MEASUREMENTS_SQL = """
SELECT msm_id, monitoring_goal, query_type, target, ts, running FROM measurements
UNION ALL
SELECT n.msm_id, n.monitoring_goal, n.query_type, n.target, 1773619200 AS ts, true AS running
FROM (VALUES (80214200, 'pubdelay', 'dnskey', '192.0.2.54'), (80214001, 'pubdelay', 'dnskey', '192.0.2.53'))
     AS n(msm_id, monitoring_goal, query_type, target)
WHERE n.msm_id NOT IN (SELECT msm_id FROM measurements)
"""

STOP_MEASUREMENTS_SQL = """
SELECT msm_id, monitoring_goal, query_type, target, ts,
  CASE WHEN monitoring_goal = 'propdelay' AND query_type = 'dnskey' THEN false ELSE running END AS running
FROM measurements
"""

EXPORT_OBSERVATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT msm_id, monitoring_goal, query_type, target, ts, vp,
  '{{' || concat_ws(', ',
    CASE WHEN algorithm IS NOT NULL THEN '"algorithm": ' || algorithm END,
    CASE WHEN protocol IS NOT NULL THEN '"protocol": ' || protocol END,
    CASE WHEN flags IS NOT NULL THEN '"flags": ' || flags END,
    CASE WHEN key_tag IS NOT NULL THEN '"key_tag": ' || key_tag END,
    CASE WHEN return_code IS NOT NULL THEN '"return_code": ' || to_json(return_code) END) || '}}' AS vals
FROM obs
ORDER BY msm_id, ts
"""
