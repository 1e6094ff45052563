"""Reading and storing helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.session import new_run_dir


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The Parquet table ``<path>/<table>.parquet``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what was written, and every
    reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the id's decimal text modulo ``folds`` (null id: -1)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with their label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``; an id with several labels takes the largest. The
    ids are bounded by ``rows`` before they meet the documents, so they may be broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
