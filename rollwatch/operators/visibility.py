"""How widely each key is seen: distinct vantage points per time bucket, target, key class
and key tag, the responding VPs of each class, shares, and the dense and wide series.

All counts are exact distinct counts (``count_distinct``), which Spark plans as a partial
aggregation on (group, vp) before the shuffle, so a hot group never gathers its raw rows in
one task. A VP that saw two tags of a class counts once in the class denominator.
"""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.functions.columns import REPORTED_KEY_CLASSES, bucket_start, key_class, percent
from rollwatch.operators.joins import bounded_broadcast
from rollwatch.operators.facts import OBSERVATIONS_CTE

PUBLICATION_WIDTH = 300
TTL_DNSKEY = 3600
TTL_DS = 3600

SERIES = ["target", "key_class", "key_tag"]
CLASS_KEY = ["goal", "record", "bucket", "target", "key_class"]
TAG_KEY = CLASS_KEY + ["key_tag"]


def bucket_width(goal: str, publication_width: int = PUBLICATION_WIDTH, ttl_dnskey: int = TTL_DNSKEY,
                 ttl_ds: int = TTL_DS):
    """Bucket width of a goal: the publication interval, or the TTL of the fact's record."""
    if goal == "pubdelay":
        return F.lit(publication_width)
    return F.when(F.col("query_type") == "ds", F.lit(ttl_ds)).otherwise(F.lit(ttl_dnskey))


def key_rows(obs: DataFrame, width=None) -> DataFrame:
    """Key observations as (goal, record, bucket, target, key_class, key_tag, vp, ts).

    ``width`` is an int or a column (default: by goal, see :func:`bucket_width`); facts
    without a key tag are left out.
    """
    goal_width = (F.when(F.col("monitoring_goal") == "pubdelay", F.lit(PUBLICATION_WIDTH))
                  .when(F.col("query_type") == "ds", F.lit(TTL_DS)).otherwise(F.lit(TTL_DNSKEY)))
    w = goal_width if width is None else (F.lit(width) if isinstance(width, int) else width)
    return (obs.where(F.col("key_tag").isNotNull())
            .select(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"),
                    bucket_start("ts", w).alias("bucket"), "target", key_class("flags").alias("key_class"),
                    "key_tag", "vp", "ts"))


def visibility(rows: DataFrame) -> DataFrame:
    """Distinct VPs per (goal, record, bucket, target, key_class, key_tag)."""
    return rows.groupBy(*TAG_KEY).agg(F.count_distinct("vp").alias("probes"))


def responding_vps(rows: DataFrame) -> DataFrame:
    """Distinct VPs that returned any key of a class per (goal, record, bucket, target, key_class)."""
    return rows.groupBy(*CLASS_KEY).agg(F.count_distinct("vp").alias("responding"))


def key_share(vis: DataFrame, responding: DataFrame) -> DataFrame:
    """Each key's share of the VPs that answered its class (percent, two decimals, ties to even)."""
    return (vis.join(responding, CLASS_KEY, "left")
            .select(*TAG_KEY, "probes", "responding",
                    percent("probes", "responding").alias("share")))


def relative_visibility(vis: DataFrame) -> DataFrame:
    """Each key's VP count as a percentage of the most-seen key of its class (unrounded)."""
    top = F.max("probes").over(Window.partitionBy(*CLASS_KEY))
    return vis.select(*TAG_KEY, "probes", (F.col("probes") * 100.0 / top).alias("relative"))


def densify(vis: DataFrame, buckets: DataFrame) -> DataFrame:
    """Give every series of a (goal, record) a row in every bucket of that group, 0 where absent.

    ``buckets`` holds the (goal, record, bucket) that have data. Series meet the buckets of their
    own group only, so the grid is the result itself: it grows with the buckets in use, not with the
    time span between them or the number of probes.
    """
    series = vis.select("goal", "record", *SERIES).distinct()
    return (buckets.join(series, ["goal", "record"]).join(vis, TAG_KEY, "left")
            .select(*TAG_KEY, F.coalesce("probes", F.lit(0)).cast("long").alias("probes")))


def densified_key_series(rows: DataFrame) -> DataFrame:
    """Dense key series over the buckets that have data for each goal and record."""
    vis = visibility(rows)
    return densify(vis, vis.select("goal", "record", "bucket").distinct())


def key_series_wide(dense: DataFrame) -> DataFrame:
    """Wide view: one row per (goal, record, bucket), one column per series
    ``<target>|<key_class>|<key_tag>`` holding its VP count."""
    label = F.concat_ws("|", "target", "key_class", F.col("key_tag").cast("string"))
    return (dense.withColumn("series", label)
            .groupBy("goal", "record", "bucket")
            .pivot("series")
            .agg(F.first("probes"))
            .orderBy("goal", "record", "bucket"))


def split_levels(values: list[int], min_length: int, min_shift: float) -> list[tuple[int, float, float]]:
    """Places at which the level of a series shifts, each with the means before and after it.

    A segment is split where the sum of deviations from its mean is largest (the earliest place
    if equal), if the means of both sides differ by at least ``min_shift``; both sides are treated alike.
    """
    found, segments = [], [(0, len(values))]
    while segments:
        start, end = segments.pop()
        size, sums = end - start, list(accumulate(values[start:end], initial=0))
        places = range(min_length, size - min_length + 1)
        if not places:
            continue
        # Whole numbers, so that equal sums are equal.
        place = max(places, key=lambda i: abs(size * sums[i] - i * sums[size]))
        left, right = sums[place], sums[size] - sums[place]
        if abs(left * (size - place) - right * place) >= min_shift * place * (size - place):
            found.append((start + place, left / place, right / (size - place)))
            segments += [(start, start + place), (start + place, end)]
    return found


def share_change_points(report: DataFrame, min_buckets: int = 6, min_shift: float = 20.0) -> DataFrame:
    """Buckets at which a key's share among resolvers shifts lastingly by ``min_shift`` percentage points.

    ``report`` has the rows of the propagation report. Each level must last for ``min_buckets``
    buckets; a constant series has no change point. A series has one value per TTL, so one task
    holds years of it.
    """
    series = ["record", *SERIES]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        hundredths = [round(100 * share) for share in rows["share"]]
        found = split_levels(hundredths, min_buckets, 100 * min_shift)
        return rows.iloc[[place for place, _, _ in found]][[*series, "bucket"]].assign(
            share_before=[before / 100 for _, before, _ in found], share_after=[after / 100 for _, _, after in found])

    return (report.where(F.col("share").isNotNull()).select(*series, "bucket", "share").groupBy(*series)
            .applyInPandas(run, "record string, target string, key_class string, key_tag int, bucket bigint, "
                                "share_before double, share_after double"))


def server_names(addresses: DataFrame) -> DataFrame:
    """One host name per address: a parent name wins, then the alphabetically smallest."""
    ranked = addresses.select("address", F.struct(
        F.when(F.col("role") == "parent", F.lit(0)).otherwise(F.lit(1)).alias("rank"),
        F.col("ns_name").alias("ns_name")).alias("choice"))
    return ranked.groupBy("address").agg(F.min("choice").alias("choice")).select(
        F.col("address").alias("target"), F.col("choice.ns_name").alias("ns_name"))


def server_key_visibility(vis: DataFrame, addresses: DataFrame) -> DataFrame:
    """Publication visibility labelled with the host name of each server (NULL if unknown)."""
    names = bounded_broadcast(server_names(addresses))
    return (vis.join(names, "target", "left")
            .select("record", "bucket", "target", "ns_name", "key_class", "key_tag", "probes"))


def key_class_census(obs: DataFrame) -> DataFrame:
    """Facts, VPs and tags per (goal, record, key class); ``reported`` marks the classes that
    the key reports show."""
    return (obs.select(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"),
                       key_class("flags").alias("key_class"), "vp", "key_tag")
            .groupBy("goal", "record", "key_class")
            .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("vp").alias("vps"),
                 F.count_distinct("key_tag").alias("tags"))
            .withColumn("reported", F.col("key_class").isin(REPORTED_KEY_CLASSES)))


def observation_rows(obs: DataFrame, width=None) -> DataFrame:
    """Key observations reduced to what the reports need, one row per (goal, record, bucket,
    target, key_class, key_tag, vp); facts without a key tag are kept, for their bucket."""
    goal_width = (F.when(F.col("monitoring_goal") == "pubdelay", F.lit(PUBLICATION_WIDTH))
                  .when(F.col("query_type") == "ds", F.lit(TTL_DS)).otherwise(F.lit(TTL_DNSKEY)))
    w = goal_width if width is None else (F.lit(width) if isinstance(width, int) else width)
    return (obs.select(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"),
                       bucket_start("ts", w).alias("bucket"), "target",
                       key_class("flags").alias("key_class"), "key_tag", "vp")
            .distinct())


def key_report_from_rows(rows: DataFrame) -> DataFrame:
    """Report rows from observation rows: for each goal and record, every reported series
    present gets a row in every bucket holding any observation of that record, with probes
    (0 where absent) and the share of the class's responding VPs (NULL where the class had
    none). Columns: goal, record, bucket, target, key_class, key_tag, probes, share.
    """
    buckets = rows.select("goal", "record", "bucket").distinct()
    keyed = rows.where(F.col("key_tag").isNotNull() & F.col("key_class").isin(REPORTED_KEY_CLASSES))
    vis = keyed.groupBy(*TAG_KEY).agg(F.count("vp").alias("probes"))  # a fact without an address is no probe
    resp = responding_vps(keyed)
    dense = densify(vis, buckets)
    return (dense.join(resp, CLASS_KEY, "left")
            .select(*TAG_KEY, "probes", percent("probes", "responding").alias("share")))


def key_report(obs: DataFrame, width=None) -> DataFrame:
    """Report rows of observations (see :func:`key_report_from_rows`)."""
    return key_report_from_rows(observation_rows(obs, width))


# Reference SQL (DuckDB). keyrows: key observations of both goals with their buckets.

KEY_ROWS_CTE = f"""
{OBSERVATIONS_CTE},
keyrows AS (
  SELECT monitoring_goal AS goal, query_type AS record,
    ts - ts % (CASE WHEN monitoring_goal = 'pubdelay' THEN 300 ELSE 3600 END) AS bucket,
    target, COALESCE(CAST(flags AS VARCHAR), 'DS') AS key_class, key_tag, vp, ts
  FROM obs
  WHERE monitoring_goal IN ('pubdelay', 'propdelay') AND query_type IN ('dnskey', 'ds')
    AND key_tag IS NOT NULL),
vis AS (
  SELECT goal, record, bucket, target, key_class, key_tag, count(DISTINCT vp) AS probes
  FROM keyrows GROUP BY ALL),
resp AS (
  SELECT goal, record, bucket, target, key_class, count(DISTINCT vp) AS responding
  FROM keyrows GROUP BY ALL)
"""

PUBLICATION_VISIBILITY_SQL = f"""
WITH {KEY_ROWS_CTE}
SELECT record, bucket, target, key_class, key_tag, probes FROM vis WHERE goal = 'pubdelay'
"""

PROPAGATION_VISIBILITY_SQL = f"""
WITH {KEY_ROWS_CTE}
SELECT record, bucket, target, key_class, key_tag, probes FROM vis WHERE goal = 'propdelay'
"""

RESPONDING_VPS_SQL = f"""
WITH {KEY_ROWS_CTE}
SELECT * FROM resp
"""

KEY_SHARE_SQL = f"""
WITH {KEY_ROWS_CTE}
SELECT v.goal, v.record, v.bucket, v.target, v.key_class, v.key_tag, v.probes, r.responding,
  round_even(CAST(v.probes AS DOUBLE) / r.responding * 100.0 * 100.0, 0) / 100.0 AS share
FROM vis v JOIN resp r USING (goal, record, bucket, target, key_class)
"""

RELATIVE_VISIBILITY_SQL = f"""
WITH {KEY_ROWS_CTE}
SELECT goal, record, bucket, target, key_class, key_tag, probes,
  probes * 100.0 / max(probes) OVER (PARTITION BY goal, record, bucket, target, key_class) AS relative
FROM vis
"""

DENSIFIED_KEY_SERIES_SQL = f"""
WITH {KEY_ROWS_CTE},
series AS (SELECT DISTINCT goal, record, target, key_class, key_tag FROM vis),
buckets AS (SELECT DISTINCT goal, record, bucket FROM vis)
SELECT s.goal, s.record, b.bucket, s.target, s.key_class, s.key_tag, COALESCE(v.probes, 0) AS probes
FROM series s JOIN buckets b USING (goal, record)
LEFT JOIN vis v ON v.goal = s.goal AND v.record = s.record AND v.bucket = b.bucket
  AND v.target = s.target AND v.key_class = s.key_class AND v.key_tag = s.key_tag
"""

SERVER_KEY_VISIBILITY_SQL = f"""
WITH {KEY_ROWS_CTE},
addresses AS (
  SELECT DISTINCT role, ns_name, trim(unnest(regexp_split_to_array(addresses, '[,\\s]+'))) AS address
  FROM nameservers WHERE addresses IS NOT NULL),
names AS (
  SELECT address, arg_min(ns_name, (CASE WHEN role = 'parent' THEN 0 ELSE 1 END, ns_name)) AS ns_name
  FROM addresses WHERE address <> '' GROUP BY address)
SELECT v.record, v.bucket, v.target, n.ns_name, v.key_class, v.key_tag, v.probes
FROM vis v LEFT JOIN names n ON n.address = v.target
WHERE v.goal = 'pubdelay'
"""

KEY_CLASS_CENSUS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT monitoring_goal AS goal, query_type AS record, COALESCE(CAST(flags AS VARCHAR), 'DS') AS key_class,
  count(*) AS facts, count(DISTINCT vp) AS vps, count(DISTINCT key_tag) AS tags,
  COALESCE(CAST(flags AS VARCHAR), 'DS') IN ('256', '257', 'DS') AS reported
FROM obs
WHERE monitoring_goal IN ('pubdelay', 'propdelay') AND query_type IN ('dnskey', 'ds')
GROUP BY ALL
"""

# The key visibility report over a fact store given as the measurement_data view: dense
# series per goal and record over every bucket holding an observation, with shares.
KEY_REPORT_SQL = f"""
WITH {OBSERVATIONS_CTE},
rows AS (
  SELECT monitoring_goal AS goal, query_type AS record,
    ts - ts % (CASE WHEN monitoring_goal = 'pubdelay' THEN 300 ELSE 3600 END) AS bucket,
    target, COALESCE(CAST(flags AS VARCHAR), 'DS') AS key_class, key_tag, vp
  FROM obs WHERE monitoring_goal IN ('pubdelay', 'propdelay') AND query_type IN ('dnskey', 'ds')),
buckets AS (SELECT DISTINCT goal, record, bucket FROM rows),
keyed AS (SELECT * FROM rows WHERE key_tag IS NOT NULL AND key_class IN ('256', '257', 'DS')),
vis AS (SELECT goal, record, bucket, target, key_class, key_tag, count(DISTINCT vp) AS probes
        FROM keyed GROUP BY ALL),
resp AS (SELECT goal, record, bucket, target, key_class, count(DISTINCT vp) AS responding
         FROM keyed GROUP BY ALL),
series AS (SELECT DISTINCT goal, record, target, key_class, key_tag FROM vis)
SELECT s.goal, s.record, b.bucket, s.target, s.key_class, s.key_tag, COALESCE(v.probes, 0) AS probes,
  round_even(CAST(COALESCE(v.probes, 0) AS DOUBLE) / r.responding * 100.0 * 100.0, 0) / 100.0 AS share
FROM series s JOIN buckets b USING (goal, record)
LEFT JOIN vis v ON v.goal = s.goal AND v.record = s.record AND v.bucket = b.bucket AND v.target = s.target
  AND v.key_class = s.key_class AND v.key_tag = s.key_tag
LEFT JOIN resp r ON r.goal = s.goal AND r.record = s.record AND r.bucket = b.bucket AND r.target = s.target
  AND r.key_class = s.key_class
"""
