"""Silent periods of vantage points, found between the sessions in which they answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwatch.operators.responses import explode_responses

GAP = 6 * 3600


def silences(responses: DataFrame, who: list[str], end: int, gap: int = GAP) -> DataFrame:
    """Periods of more than ``gap`` seconds without a response of ``who``: ``last_ts`` before and
    ``resumed_ts`` after it, NULL if the silence lasts until ``end``.

    Responses are first merged into sessions, so that only one row per active period is put in order.
    """
    session = F.session_window(F.timestamp_seconds("ts"), f"{gap} seconds")  # still open exactly ``gap`` seconds later
    active = responses.groupBy(*who, session).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    following = F.lead("first_ts").over(Window.partitionBy(*who).orderBy("first_ts"))
    return (active.select(*who, "last_ts", following.alias("resumed_ts"))
            .where(F.col("resumed_ts").isNotNull() | (F.lit(end) - F.col("last_ts") > gap)))


def vp_outages(probe_results: DataFrame, gap: int = GAP) -> DataFrame:
    """Silences of every vantage point: ``vp, last_ts, resumed_ts, seconds, probe_silent``.

    ``probe_silent`` tells whether the whole probe was silent for more than ``gap`` within that time;
    otherwise only this resolver or server was. The time before a first response is no silence.
    """
    end = probe_results.agg(F.max("timestamp")).first()[0]
    responses = explode_responses(probe_results).select("prb_id", "vp", "ts")
    own = silences(responses.where("vp is not null"), ["prb_id", "vp"], end or 0, gap)
    probe = silences(responses, ["prb_id"], end or 0, gap).select(
        "prb_id", F.col("last_ts").alias("probe_last"), F.coalesce("resumed_ts", F.lit(end)).alias("probe_resumed"))
    until = F.coalesce("resumed_ts", F.lit(end))
    both = (own.join(probe, "prb_id").where((F.col("probe_last") >= F.col("last_ts")) & (F.col("probe_resumed") <= until))
            .select("vp", "last_ts").distinct().withColumn("probe_silent", F.lit(True)))
    return (own.join(both, ["vp", "last_ts"], "left")
            .select("vp", "last_ts", "resumed_ts", (until - F.col("last_ts")).alias("seconds"),
                    F.coalesce("probe_silent", F.lit(False)).alias("probe_silent")))
