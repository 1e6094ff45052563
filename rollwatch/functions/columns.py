"""Column expressions shared by the jobs; all run inside the JVM (whole-stage codegen where
Spark supports it)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollwatch import schemas

# Key classes that the key visibility reports show: zone signing keys, key signing keys and DS.
REPORTED_KEY_CLASSES = ["256", "257", "DS"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_tag(flags, protocol, algorithm, key_b64) -> Column:
    """Key tag of a DNSKEY record (RFC 4034 appendix B checksum), for every algorithm.

    The RDATA bytes (flags as two big-endian bytes, protocol, algorithm, then the key) are
    read as big-endian 16-bit words, an odd last byte being the high byte of a last word;
    the words are summed and the carry is folded once. A key that is not valid base64 gives
    NULL.
    """
    key_hex = F.hex(F.try_to_binary(_col(key_b64), F.lit("base64")))
    rdata_hex = F.concat(
        F.lpad(F.hex(_col(flags)), 4, "0"),
        F.lpad(F.hex(_col(protocol)), 2, "0"),
        F.lpad(F.hex(_col(algorithm)), 2, "0"),
        key_hex,
    )
    padded = F.when(F.length(rdata_hex) % 4 == 2, F.concat(rdata_hex, F.lit("00"))).otherwise(rdata_hex)
    words = F.regexp_extract_all(padded, F.lit("([0-9A-F]{4})"), 1)
    total = F.aggregate(words, F.lit(0).cast("long"),
                        lambda acc, w: acc + F.conv(w, 16, 10).cast("long"))
    return ((total.bitwiseAND(0xFFFF) + F.shiftright(total, 16)).bitwiseAND(0xFFFF)).cast("int")


def bucket_start(ts, width, origin=None) -> Column:
    """Start of the tumbling bucket of width ``width`` seconds holding ``ts``.

    Buckets are aligned to the epoch by default, so they do not move with the selected
    range; ``origin`` (a number or column) aligns them to another instant instead.
    """
    w = F.lit(width) if isinstance(width, int) else _col(width)
    if origin is None:
        return (_col(ts) - F.pmod(_col(ts), w)).cast("long")
    o = F.lit(origin) if isinstance(origin, int) else _col(origin)
    return (_col(ts) - F.pmod(_col(ts) - o, w)).cast("long")


def start_day_origin(df, ts: str = "ts") -> int | None:
    """Midnight UTC of the day of the earliest ``ts`` (one number, from one aggregate): the
    alignment of buckets that start on the first day of the data."""
    first = df.agg(F.min(ts)).first()[0]
    return None if first is None else int(first - first % 86400)


def key_class(flags="flags") -> Column:
    """Flags as decimal text for DNSKEY facts ('256', '257', '385', ...), 'DS' when unset."""
    return F.coalesce(_col(flags).cast("string"), F.lit("DS"))


def percent(part, whole) -> Column:
    """``part / whole * 100`` rounded to two decimals, ties to even on the scaled value.

    NULL when ``whole`` is 0 or NULL.
    """
    share = F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
    return F.rint(share * F.lit(100.0)) / F.lit(100.0)


def parse_payload(vals="vals") -> Column:
    """The JSON payload text as a struct of the five typed payload fields."""
    return F.from_json(_col(vals), schemas.PAYLOAD)


def is_json_object(vals="vals") -> Column:
    """True when the whole text is one JSON object (not an array, scalar or invalid text, and
    nothing follows the object)."""
    text = F.rtrim(_col(vals), F.lit(" \t\n\r"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False)) & text.endswith("}")


def encode_payload() -> Column:
    """The payload columns as export JSON text: non-null fields in the order algorithm,
    protocol, flags, key_tag, return_code, written ``{"key": value, ...}``."""
    members = []
    for name in ("algorithm", "protocol", "flags", "key_tag"):
        members.append(F.when(F.col(name).isNotNull(),
                              F.concat(F.lit(f'"{name}": '), F.col(name).cast("string"))))
    # A one-element JSON array of the text, without its brackets, is the quoted, escaped text.
    quoted = F.to_json(F.array(F.col("return_code")))
    members.append(F.when(F.col("return_code").isNotNull(),
                          F.concat(F.lit('"return_code": '), quoted.substr(F.lit(2), F.length(quoted) - 2))))
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def seconds_of(ts_col) -> Column:
    """Timestamp as epoch seconds with fraction."""
    return F.unix_micros(_col(ts_col)).cast("double") / F.lit(1e6)
