"""Which vantage points saw which key, as bitmaps: exact counts for any bucket width from one small table.

Every vantage point has a number, and a bitmap holds one bit for each number (Spark keeps 32,768 of
them in one binary value, so larger sets spread over several rows). Bitmaps of short buckets merge
into those of longer ones by OR, which counts nobody twice.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.functions.columns import bucket_start, key_class
from rollwatch.operators.facts import REGISTRY_KEY, goal_condition
from rollwatch.operators.joins import bounded_broadcast
from rollwatch.operators.visibility import KEY_ROWS_CTE

BASE_WIDTH = 300
WIDTHS = (3600, 86400, 604800)
PARTS = 256
KEY = ["target", "key_class", "key_tag"]
NUMBERS = "vp string, number bigint"
BITMAPS = ("msm_id bigint, monitoring_goal string, query_type string, target string, bucket bigint, key_class string, "
           "key_tag int, chunk bigint, vps binary")


def numbered(vps: DataFrame, used: int = 0) -> DataFrame:
    """``vp, number`` for distinct ``vps``, counting on from ``used`` without gaps.

    Numbers are dealt within parts by hash; a part's first number follows from the sizes of the
    parts before it, so no task sees all vantage points.
    """
    parts = vps.select("vp", F.pmod(F.xxhash64("vp"), F.lit(PARTS)).alias("part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("vp"))
    return parts.join(F.broadcast(starts), "part").select("vp", (place + F.col("start") + used).cast("bigint").alias("number"))


def _bitmap(number: str = "number"):
    return F.bitmap_construct_agg(F.bitmap_bit_position(number))


def vp_bitmaps(facts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of the vantage points that saw each key, per measurement and 300-second bucket."""
    rows = facts.where("key_tag is not null").select(*REGISTRY_KEY, bucket_start("ts", BASE_WIDTH).alias("bucket"),
                                                     key_class("flags").alias("key_class"), "key_tag", "vp")
    return (rows.join(numbers, "vp")
            .groupBy(*REGISTRY_KEY, "bucket", "key_class", "key_tag", F.bitmap_bucket_number("number").alias("chunk"))
            .agg(_bitmap().alias("vps")))


def merged_bitmaps(bitmaps: DataFrame, registry: DataFrame, goals: list[str], records: list[str], widths) -> DataFrame:
    """Bitmaps of the registered measurements of ``goals``, merged to the longest bucket that fits all ``widths``."""
    for width in widths:
        if width <= 0 or width % BASE_WIDTH:
            raise ValueError(f"a width must be a multiple of {BASE_WIDTH} seconds, not {width}")
    chosen = goal_condition(goals, records)
    known = bounded_broadcast(registry.where(chosen).select(*REGISTRY_KEY))
    return (bitmaps.where(chosen).join(known, REGISTRY_KEY, "left_semi")
            .groupBy(F.col("monitoring_goal").alias("goal"), F.col("query_type").alias("record"),
                     bucket_start("bucket", gcd(*widths)).alias("bucket"), *KEY, "chunk")
            .agg(F.bitmap_or_agg("vps").alias("vps")))


def bitmap_visibility(merged: DataFrame, numbers: DataFrame, excluded: DataFrame, widths=WIDTHS) -> DataFrame:
    """Distinct vantage points per key and per key class in buckets of every width, without excluded ones.

    Spark has no bitwise difference of bitmaps, but the excluded ones are taken off exactly: the vantage
    points that are in the union with the excluded ones, less the number of excluded ones.
    """
    gone = (numbers.join(excluded.select("vp"), "vp", "left_semi")
            .groupBy(F.bitmap_bucket_number("number").alias("chunk"))
            .agg(_bitmap().alias("gone")))
    wide = (merged.join(gone, "chunk", "left")
            .select("*", F.explode(F.array(*[F.lit(w).cast("bigint") for w in dict.fromkeys(widths)])).alias("width"))
            .withColumn("bucket", F.col("bucket") - F.pmod("bucket", "width")))
    group = ["goal", "width", "record", "bucket", "target", "key_class"]

    def counted(columns: list[str], name: str) -> DataFrame:
        both = wide.select(*columns, "chunk", F.coalesce(F.bitmap_count("gone"), F.lit(0)).alias("n_gone"),
                           F.explode(F.array_compact(F.array("vps", "gone"))).alias("vps"))
        return (both.groupBy(*columns, "chunk").agg((F.bitmap_count(F.bitmap_or_agg("vps")) - F.max("n_gone")).alias("n"))
                .groupBy(*columns).agg(F.sum("n").alias(name)))

    return (counted([*group, "key_tag"], "probes").where("probes > 0").join(counted(group, "responding"), group)
            .select(*group, "key_tag", "probes", "responding"))


# Reference SQL (DuckDB): a direct count over all facts, for the default widths.
BITMAP_VISIBILITY_SQL = f"""
WITH {KEY_ROWS_CTE},
wide AS (
  SELECT goal, width, record, ts - ts % width AS bucket, target, key_class, key_tag, vp
  FROM keyrows, (VALUES (3600), (86400), (604800)) w(width) WHERE vp IS NOT NULL),
answered AS (
  SELECT goal, width, record, bucket, target, key_class, count(DISTINCT vp) AS responding FROM wide GROUP BY ALL),
counted AS (
  SELECT goal, width, record, bucket, target, key_class, key_tag, count(DISTINCT vp) AS probes FROM wide GROUP BY ALL)
SELECT goal, width, record, bucket, target, key_class, key_tag, probes, responding
FROM counted JOIN answered USING (goal, width, record, bucket, target, key_class)
"""
