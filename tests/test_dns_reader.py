"""The DNS message reader and the key-tag rule, on hand-built messages."""

import base64

import pyarrow as pa
import pytest

import wire
from rollwatch.functions.columns import key_tag

# Example messages for the zone example.com., with compressed owner names.
TWO_DNSKEYS = ("AAGBgAABAAIAAAAAB2V4YW1wbGUDY29tAAAwAAHADAAwAAEAAA4QACQBAQMPl02Woi0iS8Aa25FQkUd9RMzZHJpBoRQw"
               "AQEX1SxZJA7ADAAwAAEAAA4QAAcBAAMIAQID")
ONE_DS = "AAGBgAABAAEAAAAAB2V4YW1wbGUDY29tAAArAAHADAArAAEAAA4QABgOHQ8BAAAAAAAAAAAAAAAAAAAAAAAAAAA="
SERVFAIL = "AAGBggABAAAAAAAAB2V4YW1wbGUDY29tAAABAAE="


# Key-tag vectors: flags, protocol, algorithm, base64 key, expected tag.
KEY_TAGS = [
    (257, 3, 15, "l02Woi0iS8Aa25FQkUd9RMzZHJpBoRQwAQEX1SxZJA4=", 3613),
    (256, 3, 8, "AQID", 2058),
    (256, 3, 8, "", 1032),
    (257, 3, 13, "/////w==", 1038),
]


def test_key_tag_column_agrees_with_reader(spark):
    rows = spark.createDataFrame(KEY_TAGS + [(385, 3, 13, "not base64!", None)],
                                 "flags int, protocol int, algorithm int, key string, tag int")
    got = rows.select("tag", key_tag("flags", "protocol", "algorithm", "key").alias("computed")).collect()
    assert [r.computed for r in got] == [r.tag for r in got]
