"""Parquet readers with explicit schemas.

Every table is read lazily, so a job scans only the tables and columns its plan uses;
Catalyst pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollwatch import schemas

TABLE_SCHEMAS = {
    "probe_results": schemas.PROBE_RESULTS,
    "measurements": schemas.MEASUREMENTS,
    "nameservers": schemas.NAMESERVERS,
    "measurement_data": schemas.MEASUREMENT_DATA,
    "excluded_vps": schemas.EXCLUDED_VPS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, ``<path>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


class Tables:
    """The measurement tables of one data folder, each read on first use."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def probe_results(self) -> DataFrame:
        return read_table(self.spark, self.path, "probe_results")

    @cached_property
    def measurements(self) -> DataFrame:
        return read_table(self.spark, self.path, "measurements")

    @cached_property
    def nameservers(self) -> DataFrame:
        return read_table(self.spark, self.path, "nameservers")

    @cached_property
    def measurement_data(self) -> DataFrame:
        return read_table(self.spark, self.path, "measurement_data")

    @cached_property
    def excluded_vps(self) -> DataFrame:
        return read_table(self.spark, self.path, "excluded_vps")


def load_tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded JSON lines as raw results, with each line's ``file``. A line that is no complete
    JSON object has its text in ``broken``, and none of its fields should be used."""
    columns = StructType([*schemas.PROBE_RESULTS.fields, StructField("broken", StringType())])
    raw = spark.read.schema(columns).option("columnNameOfCorruptRecord", "broken").json(path)
    return raw.select("*", F.col("_metadata.file_path").alias("file"))


def read_results(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Raw probe results as downloaded: JSON lines (one result per line) or Parquet.

    Read with the fixed raw schema; a failure object under ``error`` is kept as its JSON
    text. When the files carry no ``fetched_at``, the download time is taken from each
    file's modification time (Spark's file metadata column).
    """
    reader = spark.read.schema(schemas.PROBE_RESULTS)
    raw = reader.json(path) if fmt == "json" else reader.format(fmt).load(path)
    fetched = F.coalesce(F.col("fetched_at"), F.col("_metadata.file_modification_time"))
    return raw.withColumn("fetched_at", fetched)
