"""How many resolvers returned both the old and the new key, from small daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch holds up to 2^14 vantage points exactly and is off by less than one percent beyond.
SKETCH_SIZE = 14
RANGES = (("2026-03-02", "2026-03-15"), ("2026-03-02", "2026-03-08"), ("2026-03-09", "2026-03-15"))


def daily_sketches(sightings: DataFrame) -> DataFrame:
    """One theta sketch of vantage points per UTC day, record, target and key. Sketches of several
    days merge into that of the whole time, so a day is never read again."""
    day = F.to_date(F.timestamp_seconds("ts"))
    return (sightings.groupBy(day.alias("day"), "record", "target", "key_class", "key_tag")
            .agg(F.theta_sketch_agg("vp", SKETCH_SIZE).alias("vps")))


def key_overlap(sketches: DataFrame, ranges=RANGES) -> DataFrame:
    """Estimated vantage points that returned both and either of two keys of a class (``tag_a < tag_b``)
    within each range of days, both ends included."""
    days = [[F.lit(dt.date.fromisoformat(day)) for day in pair] for pair in dict.fromkeys(ranges)]
    covering = F.filter(F.array(*[F.struct(a.alias("first_day"), b.alias("last_day")) for a, b in days]),
                        lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    group = ["first_day", "last_day", "record", "target", "key_class"]
    merged = (sketches.select("*", F.inline(covering)).groupBy(*group, "key_tag")
              .agg(F.theta_union_agg("vps", SKETCH_SIZE).alias("vps")))
    side = lambda x: merged.select(*group, F.col("key_tag").alias(f"tag_{x}"), F.col("vps").alias(f"vps_{x}"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return (side("a").join(side("b"), group).where("tag_a < tag_b")
            .select(*group, "tag_a", "tag_b", estimate(F.theta_intersection("vps_a", "vps_b")).alias("vps_both"),
                    estimate(F.theta_union("vps_a", "vps_b", SKETCH_SIZE)).alias("vps_either")))
