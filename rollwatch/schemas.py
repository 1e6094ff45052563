"""Explicit schemas of every table the jobs read or write.

Reading with a fixed schema keeps plans stable when a file lacks a nested field and avoids
schema inference on large inputs.
"""

from pyspark.sql import types as T

RESULT = T.StructType([
    T.StructField("abuf", T.StringType()),
    T.StructField("rt", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
])

RESULTSET_ENTRY = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("af", T.IntegerType()),
    T.StructField("dst_addr", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", RESULT),
])

# Raw results of DNS measurements, one row per probe result.
PROBE_RESULTS = T.StructType([
    T.StructField("msm_id", T.LongType(), False),
    T.StructField("prb_id", T.LongType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("af", T.IntegerType(), False),
    T.StructField("fw", T.IntegerType()),
    T.StructField("src_addr", T.StringType()),
    T.StructField("dst_addr", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", RESULT),
    T.StructField("resultset", T.ArrayType(RESULTSET_ENTRY)),
    T.StructField("fetched_at", T.TimestampType(), False),
])

# Measurement registry.
MEASUREMENTS = T.StructType([
    T.StructField("msm_id", T.LongType(), False),
    T.StructField("monitoring_goal", T.StringType(), False),
    T.StructField("query_type", T.StringType(), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("ts", T.LongType(), False),
    T.StructField("running", T.BooleanType(), False),
])

# Configured name servers; addresses as typed by a person.
NAMESERVERS = T.StructType([
    T.StructField("role", T.StringType(), False),
    T.StructField("ns_name", T.StringType(), False),
    T.StructField("addresses", T.StringType()),
])

# Stored facts in their import and export form, with the payload as JSON text.
MEASUREMENT_DATA = T.StructType([
    T.StructField("msm_id", T.LongType(), False),
    T.StructField("monitoring_goal", T.StringType(), False),
    T.StructField("query_type", T.StringType(), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("ts", T.LongType(), False),
    T.StructField("vp", T.StringType(), False),
    T.StructField("vals", T.StringType(), False),
])

EXCLUDED_VPS = T.StructType([T.StructField("vp", T.StringType())])

# The payload fields of a fact, in their export order.
PAYLOAD = T.StructType([
    T.StructField("algorithm", T.IntegerType()),
    T.StructField("protocol", T.IntegerType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("key_tag", T.IntegerType()),
    T.StructField("return_code", T.StringType()),
])

FACT_KEY = ["msm_id", "monitoring_goal", "query_type", "target", "ts", "vp"]
PAYLOAD_COLUMNS = [f.name for f in PAYLOAD.fields]
# The typed fact: the six identifying columns and the five payload columns.
FACT_COLUMNS = FACT_KEY + PAYLOAD_COLUMNS

FACTS = T.StructType([f for f in MEASUREMENT_DATA.fields if f.name != "vals"] + list(PAYLOAD.fields))

ANSWER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("protocol", T.IntegerType()),
    T.StructField("algorithm", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("tag", T.IntegerType()),
])

# Output of the DNS message reader for one response.
DECODED = T.StructType([
    T.StructField("malformed", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("return_code", T.StringType()),
    T.StructField("answers", T.ArrayType(ANSWER)),
])

# Answer records of one response with their data as bytes.
RECORDS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("data", T.BinaryType()),
]))

# The DNSKEY and DS records of one DNS message, with their key tags in place of their data (``rollwatch.functions.dns.read_keys``).
KEY_ANSWERS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("tag", T.IntegerType()),
]))
