"""A lasting summary of which vantage points saw which key, extended by each refresh of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.operators import bitmaps
from rollwatch.operators.responses import DEFAULT_ZONE
from rollwatch.plans.store import FactStore, materialize, read_if_written, refresh
from rollwatch.sources.tables import Tables

GOALS, RECORDS = ["pubdelay", "propdelay"], ["dnskey", "ds"]


class VisibilitySummary:
    """Numbers of vantage points and bitmaps per key and 300-second bucket under ``path``.

    Extensions are appended; bitmaps of the same bucket merge when read, so facts that come twice
    change nothing. The numbers are written first: an extension that stops halfway can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.numbers_path, self.bitmaps_path = f"{path}/numbers", f"{path}/bitmaps"

    def numbers(self) -> DataFrame | None:
        return read_if_written(self.spark, self.numbers_path, bitmaps.NUMBERS)

    def extend(self, facts: DataFrame) -> None:
        """Add facts; those without a vantage point or key tag are ignored."""
        vps = facts.where("vp is not null and key_tag is not null").select("vp").distinct()
        known, used = self.numbers(), 0
        if known is not None:
            vps, used = vps.join(known, "vp", "left_anti"), known.agg(F.max("number")).first()[0] or 0
        bitmaps.numbered(vps, used).write.mode("append").parquet(self.numbers_path)
        bitmaps.vp_bitmaps(facts, self.numbers()).write.mode("append").parquet(self.bitmaps_path)

    def visibility(self, registry: DataFrame, excluded: DataFrame, widths, work_dir: str) -> DataFrame:
        """Exact visibility in buckets of every width, from the summary alone."""
        rows = self.spark.read.schema(bitmaps.BITMAPS).parquet(self.bitmaps_path)
        merged = materialize(bitmaps.merged_bitmaps(rows, registry, GOALS, RECORDS, widths), f"{work_dir}/merged")
        return bitmaps.bitmap_visibility(merged, self.numbers(), excluded, widths)


def summarised_visibility(tables: Tables, run_dir: str, widths=bitmaps.WIDTHS, zone: str = DEFAULT_ZONE,
                          path: str | None = None) -> DataFrame:
    """Refresh the facts, extend the summary by the new ones and answer every width from it.

    ``path`` is a folder of this job's own that keeps facts and summary from one run to the next.
    """
    spark, path = tables.spark, path or f"{run_dir}/summary"
    store, summary = FactStore(spark, f"{path}/store", seed=tables.measurement_data), VisibilitySummary(spark, path)
    if summary.numbers() is None:
        summary.extend(store.read(goals=GOALS, dedupe=False))
    registry = tables.measurements.where(F.col("monitoring_goal").isin(GOALS))
    summary.extend(refresh(tables.probe_results, registry, store, f"{run_dir}/refresh", zone=zone))
    return summary.visibility(tables.measurements, tables.excluded_vps, widths, run_dir)
