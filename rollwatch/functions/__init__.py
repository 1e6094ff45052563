"""Column functions: key tags, buckets, key classes, shares and payload encoding, plus the
Arrow UDF that reads DNS messages."""

from rollwatch.functions.columns import (REPORTED_KEY_CLASSES, bucket_start, encode_payload,
                                         is_json_object, key_class, key_tag, parse_payload, percent,
                                         seconds_of)

__all__ = ["REPORTED_KEY_CLASSES", "bucket_start", "encode_payload", "is_json_object", "key_class",
           "key_tag", "parse_payload", "percent", "seconds_of"]
