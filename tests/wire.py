"""Builds DNS messages in RFC 1035 wire format for tests."""

from __future__ import annotations

import base64
import struct


def name(text: str) -> bytes:
    out = b""
    for label in text.strip(".").split("."):
        if label:
            out += bytes([len(label)]) + label.encode("ascii")
    return out + b"\x00"


def pointer(offset: int) -> bytes:
    return struct.pack("!H", 0xC000 | offset)


def record(owner: bytes, rtype: int, rdata: bytes, ttl: int = 3600) -> bytes:
    return owner + struct.pack("!HHIH", rtype, 1, ttl, len(rdata)) + rdata


def dnskey(flags: int, protocol: int, algorithm: int, key: bytes) -> bytes:
    return struct.pack("!HBB", flags, protocol, algorithm) + key


def ds(tag: int, algorithm: int = 13, digest_type: int = 2, digest: bytes = b"\x01" * 32) -> bytes:
    return struct.pack("!HBB", tag, algorithm, digest_type) + digest


def message(rcode: int = 0, question: str = "example.com.", qtype: int = 48, answers=()) -> bytes:
    header = struct.pack("!HHHHHH", 1, 0x8180 | rcode, 1, len(answers), 0, 0)
    body = name(question) + struct.pack("!HH", qtype, 1)
    return header + body + b"".join(answers)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode("ascii")
