"""From raw probe results to decoded responses and typed facts.

A probe result either answers one direct query (its own ``result``) or holds one entry per
recursive resolver of the probe (``resultset``). All responses are exploded in a single
pass over the scan; messages are decoded by the Arrow UDF of :mod:`rollwatch.functions.dns`;
key tags are computed by a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwatch import schemas
from rollwatch.functions.columns import key_tag
from rollwatch.functions.dns import decode_message, decode_without_key_texts
from rollwatch.operators.joins import bounded_broadcast

DEFAULT_ZONE = "rollme.test."

RESPONSE_FIELDS = ("af", "dst_addr", "error", "abuf")
_FIELD_TYPES = {"af": T.IntegerType(), "dst_addr": T.StringType(), "error": T.StringType(),
                "abuf": T.StringType()}
_ENTRY_FIELD = {"af": "resultset.af", "dst_addr": "resultset.dst_addr", "error": "resultset.error",
                "abuf": "resultset.result.abuf"}
_OWN_FIELD = {"af": "af", "dst_addr": "dst_addr", "error": "error", "abuf": "result.abuf"}


def all_responses(probe_results: DataFrame, keep=(), fields=RESPONSE_FIELDS) -> DataFrame:
    """Every response of every raw result, including those without a message.

    A row's own result is a response when the row is a direct query (no resultset) or
    carries a result; each resultset entry is a response with its own af and address.
    Columns: msm_id, prb_id, ts (the result's timestamp), the response ``fields`` (af,
    dst_addr, error, abuf), vp, plus the columns named in ``keep``. Entries are assembled
    from per-field arrays (``arrays_zip``), so the scan reads only the nested fields used.
    """
    fields = list(dict.fromkeys(list(fields) + ["dst_addr"]))
    struct_type = T.ArrayType(T.StructType([T.StructField(f, _FIELD_TYPES[f]) for f in fields]))
    empty = F.array().cast(struct_type)
    # An array of entry fields is NULL exactly when the resultset is NULL; testing it (not the
    # whole column) keeps the other nested fields out of the scan.
    no_resultset = F.col("resultset.dst_addr").isNull()
    own = F.when(no_resultset | F.col("result").isNotNull(),
                 F.array(F.struct(*[F.col(_OWN_FIELD[f]).alias(f) for f in fields])))
    entries = F.arrays_zip(*[F.col(_ENTRY_FIELD[f]).alias(f) for f in fields]).cast(struct_type)
    responses = F.concat(F.coalesce(own.cast(struct_type), empty), F.coalesce(entries, empty))
    return (probe_results
            .select("msm_id", "prb_id", F.col("timestamp").alias("ts"), *keep, F.inline(responses))
            .withColumn("vp", F.concat(F.col("prb_id").cast("string"), F.lit("_"), F.col("dst_addr"))))


def explode_responses(probe_results: DataFrame, keep=(), drop_errors: bool = False) -> DataFrame:
    """One row per response that carries a message. A response that reports an error but
    still has a message is kept unless ``drop_errors``. Columns named in ``keep`` are
    carried along."""
    fields = ("af", "dst_addr", "abuf", "error") if drop_errors else ("af", "dst_addr", "abuf")
    responses = all_responses(probe_results, keep, fields=fields).where(F.col("abuf").isNotNull())
    if drop_errors:
        responses = responses.where(F.col("error").isNull())
    return responses.select("msm_id", "prb_id", "ts", "af", "dst_addr", "vp", "abuf", *keep)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame with fewer partitions than the cluster has cores over all cores.

    The message reader is the one CPU-heavy Python stage; a small input stored as a single
    Parquet row group would otherwise decode in one task. Large inputs already have many
    more splits than cores and are left as they are (no shuffle), as are streams.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode(responses: DataFrame, key_texts: bool = True) -> DataFrame:
    """Add the decoded message (``malformed``, ``reason``, ``return_code``, ``answers``) to a
    frame with an ``abuf`` column. DNSKEY answers carry their key tag, DS answers the tag
    they hold. Facts name keys by their tags only; without ``key_texts``, the keys themselves, most of
    a message, are left out (NULL) and need not be copied from one stage to the next."""
    reader = decode_message if key_texts else decode_without_key_texts
    return (spread(responses)
            .withColumn("_msg", reader(F.col("abuf")))
            .select("*", F.col("_msg.malformed").alias("malformed"), F.col("_msg.reason").alias("reason"),
                    F.col("_msg.return_code").alias("return_code"), F.col("_msg.answers").alias("answers"))
            .drop("_msg"))


def decode_responses(probe_results: DataFrame) -> DataFrame:
    """Decode every message: return code and answer records, or ``malformed``."""
    return ((decode(explode_responses(probe_results)))
            .select("msm_id", "prb_id", "ts", "vp", "malformed", "return_code", "answers"))


def quarantined_messages(probe_results: DataFrame) -> DataFrame:
    """Responses whose message cannot be decoded, with the raw text and the reason."""
    return (decode(explode_responses(probe_results))
            .where(F.col("malformed"))
            .select("msm_id", "prb_id", "ts", "vp", "abuf", "reason"))


def dnskey_key_tags(probe_results: DataFrame) -> DataFrame:
    """Every distinct DNSKEY record in readable responses (any owner) with its key tag and the
    number of responses carrying it. The tag is computed once per distinct record."""
    per_response = (decode(explode_responses(probe_results))
                    .where(~F.col("malformed"))
                    .select(F.explode(F.array_distinct(F.transform(
                        F.filter("answers", lambda a: a["type"] == "DNSKEY"),
                        lambda a: F.struct(a["flags"].alias("flags"), a["protocol"].alias("protocol"),
                                           a["algorithm"].alias("algorithm"),
                                           a["key"].alias("public_key"))))).alias("k"))
                    .select("k.*"))
    return (per_response
            .groupBy("flags", "protocol", "algorithm", "public_key")
            .agg(F.count(F.lit(1)).alias("responses"))
            .select("flags", "protocol", "algorithm", "public_key",
                    key_tag("flags", "protocol", "algorithm", "public_key").alias("key_tag"),
                    "responses"))


def owned_by(name, zone: str, fold_case: bool = False):
    """Whether an owner name is the zone: exact by default (letter case and trailing dot
    matter); with ``fold_case``, letter case is ignored."""
    if fold_case:
        return F.lower(name) == zone.lower()
    return name == zone


def _zone_answers(probe_results: DataFrame, record_type: str, zone: str, fold_case: bool = False) -> DataFrame:
    decoded = (decode(explode_responses(probe_results))).where(~F.col("malformed"))
    return (decoded
            .select("msm_id", "ts", "vp", F.explode(F.filter(
                "answers", lambda a: (a["type"] == record_type) & owned_by(a["name"], zone, fold_case))).alias("a")))


def dnskey_observations(probe_results: DataFrame, zone: str = DEFAULT_ZONE, fold_case: bool = False) -> DataFrame:
    """The zone's DNSKEY answers, one row per key seen by a VP at a time (owner must equal
    the zone exactly, letter case and trailing dot included, unless ``fold_case``)."""
    return (_zone_answers(probe_results, "DNSKEY", zone, fold_case)
            .select("msm_id", "ts", "vp", F.col("a.flags").alias("flags"),
                    F.col("a.protocol").alias("protocol"), F.col("a.algorithm").alias("algorithm"),
                    F.col("a.tag").alias("key_tag"))
            .distinct())


def ds_observations(probe_results: DataFrame, zone: str = DEFAULT_ZONE, fold_case: bool = False) -> DataFrame:
    """The zone's DS answers, one row per key tag seen by a VP at a time; digests of one tag
    collapse."""
    return (_zone_answers(probe_results, "DS", zone, fold_case)
            .select("msm_id", "ts", "vp", F.col("a.tag").alias("key_tag"))
            .distinct())


def attach_measurement(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Stamp goal, query type and target on each response; unregistered ids are dropped.
    The registry is a bounded dimension and is broadcast."""
    dims = registry.select("msm_id", "monitoring_goal", "query_type", "target")
    return responses.join(bounded_broadcast(dims), "msm_id")


def trust_return_codes(probe_results: DataFrame, registry: DataFrame) -> DataFrame:
    """Header return code of each readable trust-chain response, with test domain and IP version."""
    trust_registry = registry.where(F.col("monitoring_goal") == "trustchain")
    stamped = attach_measurement(explode_responses(probe_results), trust_registry)
    return (decode(stamped)
            .where(~F.col("malformed"))
            .select("msm_id", "query_type", "target", "ts", "vp", "return_code")
            .distinct())


def fact_payloads(zone: str = DEFAULT_ZONE, fold_case: bool = False):
    """Array column of the fact payloads of one stamped, decoded, readable response.

    Key measurements give one payload per DNSKEY or DS answer owned by the zone (exact
    owner match); trust-chain measurements give one payload with the return code.
    """
    null_int = F.lit(None).cast("int")
    key_facts = F.transform(
        F.filter("answers", lambda a: a["type"].isin("DNSKEY", "DS") & owned_by(a["name"], zone, fold_case)),
        lambda a: F.struct(
            F.when(a["type"] == "DNSKEY", a["algorithm"]).alias("algorithm"),
            F.when(a["type"] == "DNSKEY", a["protocol"]).alias("protocol"),
            F.when(a["type"] == "DNSKEY", a["flags"]).alias("flags"),
            a["tag"].alias("key_tag"),
            F.lit(None).cast("string").alias("return_code")))
    trust_fact = F.array(F.struct(null_int.alias("algorithm"), null_int.alias("protocol"),
                                  null_int.alias("flags"), null_int.alias("key_tag"),
                                  F.col("return_code").alias("return_code")))
    return (F.when(F.col("monitoring_goal") == "trustchain", trust_fact)
            .when(F.col("monitoring_goal").isin("pubdelay", "propdelay"), key_facts))


def facts_of_responses(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed facts of stamped, decoded responses (not de-duplicated)."""
    return (decoded
            .where(~F.col("malformed"))
            .select("msm_id", "monitoring_goal", "query_type", "target", "ts", "vp",
                    F.inline(fact_payloads(zone)))
            .select(*schemas.FACT_COLUMNS))


def decoded_facts(probe_results: DataFrame, registry: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed facts of registered measurements, each distinct fact once (nulls equal)."""
    stamped = attach_measurement(explode_responses(probe_results), registry)
    return facts_of_responses(decode(stamped, key_texts=False), zone).distinct()


# Reference SQL (DuckDB): one row per response carrying a message.
EXPLODE_RESPONSES_SQL = """
SELECT msm_id, prb_id, "timestamp" AS ts, af, dst_addr, CAST(prb_id AS VARCHAR) || '_' || dst_addr AS vp,
  result.abuf AS abuf
FROM probe_results WHERE result.abuf IS NOT NULL
UNION ALL
SELECT msm_id, prb_id, ts, e.af, e.dst_addr, CAST(prb_id AS VARCHAR) || '_' || e.dst_addr, e.result.abuf
FROM (SELECT msm_id, prb_id, "timestamp" AS ts, unnest(resultset) AS e FROM probe_results)
WHERE e.result.abuf IS NOT NULL
"""
