r"""Secret scan: pattern candidates, plus structures that only a real credential has.

Plain patterns report assignments to secret-like names, cloud access keys and
long hex strings.  Encoded candidates (base64 or hex) are reported only after
their content is decoded and confirmed: a DER key whose nested lengths add up,
an SSH key whose fields fill it, or a signed token with a JSON header that
names its algorithm.

Spans are code points, end exclusive.  A null text is an empty one.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import score_texts

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
# A line break, also one escaped as in JSON strings.
BREAK = rb"(?:[\r\n]|\\+[rn])+"
BREAKS = re.compile(BREAK)
LINE = re.compile(rb"[A-Za-z0-9+/]+")
# Base64 text in whole lines.
LINES = re.compile(rb"[A-Za-z0-9+/]+(?:" + BREAK + rb"""[A-Za-z0-9+/]+(?![^=\r\n\\"]))*={0,2}""")
# A DER sequence in base64, long enough for the shortest key, and the mark of an OpenSSH key.
DER_START = re.compile(rb"M(?=[A-P][A-Za-z0-9+/]{38})")
SSH_START = re.compile(rb"b3BlbnNzaC1rZXktdjEA")
HEX_ANY_CASE = re.compile(rb"[0-9A-Fa-f]{80,}")
SIGNED = re.compile(rb"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

# The order of kinds among spans with one start.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")
SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly, else None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def der_key_size(start: bytes) -> int:
    """Bytes of the private key that begins with ``start`` (nine bytes do), or 0 if none can.

    A key is a sequence that begins with a version number of one byte.
    """
    more = start[1] & 0x7F if start[1] & 0x80 else 0
    if start[0] != SEQUENCE or more > 4 or start[2 + more:4 + more] != bytes([INTEGER, 1]):
        return 0
    return 2 + more + (int.from_bytes(start[2:2 + more], "big") if more else start[1])


def is_der_key(data: bytes) -> bool:
    """A private key: one sequence of a small version number and key fields that fill it."""
    outer = der_parts(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_parts(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return (tags[1:3] == [SEQUENCE, OCTETS] and bool(der_parts(inner[1][1]))  # any algorithm, wrapped
            or tags[1] == OCTETS and len(inner[1][1]) >= 16  # elliptic curve
            or len(tags) >= 6 and set(tags) == {INTEGER})  # RSA and DSA


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key: its mark, then a cipher name of the stated length."""
    mark = b"openssh-key-v1\0"
    size = int.from_bytes(data[len(mark):len(mark) + 4], "big")
    return data.startswith(mark) and 0 < size <= 64 and len(data) > len(mark) + 4 + size


def decoded(candidate: bytes) -> bytes:
    """Content of a base64 string with or without line breaks and padding."""
    packed = BREAKS.sub(b"", candidate).rstrip(b"=")
    packed = packed[:len(packed) - (len(packed) % 4 == 1)]
    return base64.b64decode(packed + b"=" * (-len(packed) % 4))


def base64_end(data: bytes, at: int, size: int) -> int:
    """Where the base64 text of ``size`` bytes that starts ``at`` ends, or 0 if it is cut short."""
    left = (size * 4 + 2) // 3
    if left > len(data) - at:
        return 0
    while line := LINE.match(data, at, at + left):
        left, at = left - len(line[0]), line.end()
        if not left:
            padding = -size % 3
            return at + padding if data[at:at + padding] == b"=" * padding else at
        if gap := BREAKS.match(data, at):
            at = gap.end()
    return 0


def encoded_keys(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every private key in base64 or hex.

    A key may start anywhere in encoded text; a DER key ends where its own length says.
    """
    end = 0
    for m in DER_START.finditer(data):
        start = m.start()
        size = der_key_size(base64.b64decode(data[start:start + 12])) if start >= end else 0
        stop = base64_end(data, start, size) if size else 0
        if stop and is_der_key(decoded(data[start:stop])):
            end = stop
            yield start, end, "der_key"
    for m in SSH_START.finditer(data):
        lines = LINES.match(data, m.start())
        if is_ssh_key(decoded(lines[0])):
            yield *lines.span(), "ssh_key"
    for m in HEX_ANY_CASE.finditer(data):
        content = bytes.fromhex(m[0][:len(m[0]) // 2 * 2].decode())
        size = der_key_size(content)
        if size and is_der_key(content[:size]):
            yield m.start(), m.start() + 2 * size, "der_key"
        elif is_ssh_key(content):
            yield *m.span(), "ssh_key"


def is_signed_token(header: bytes) -> bool:
    """Does the header decode to a JSON object that names a signing algorithm?"""
    try:
        value = json.loads(base64.urlsafe_b64decode(header + b"=" * (-len(header) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def code_points(data: bytes, places: set[int]) -> dict[int, int]:
    """Code points before each byte position, counted in one pass."""
    out, at, count = {}, 0, 0
    for place in sorted(places):
        count += len(data[at:place].decode())
        out[place], at = count, place
    return out


def secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a text, in order."""
    data = (text or "").encode("utf-8", "replace")
    found, lower = [], data.lower()
    if any(name in lower for name in (b"passw", b"secret", b"token", b"api")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(data) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in data:
        found += [(*m.span(), "access") for m in ACCESS.finditer(data) if m.end() - m.start() >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(data)]
    found += encoded_keys(data)
    if b"eyJ" in data:
        found += [(*m.span(), "signed_token") for m in SIGNED.finditer(data) if is_signed_token(m[1])]
    if found and not data.isascii():
        places = code_points(data, {x for a, b, _ in found for x in (a, b)})
        found = [(places[a], places[b], kind) for a, b, kind in found]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame, carry=None, text: str = "text") -> DataFrame:
    """``row`` (the columns ``carry``), and ``starts``, ``ends`` and ``kinds`` of its secrets."""

    def make():
        def scan(content: str | None) -> tuple:
            found = secrets(content)
            return [x[0] for x in found], [x[1] for x in found], [x[2] for x in found]
        return scan

    return score_texts(docs, make, {"starts": "array<int>", "ends": "array<int>", "kinds": "array<string>"},
                       carry, text)


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with ``mark`` in place of every secret; overlapping ones get one mark."""
    parts, at = [], 0
    for start, end, _ in secrets(text):
        if start >= at:
            parts += (text[at:start], mark)
        at = max(at, end)
    return "".join((*parts, text[at:])) if parts else text


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents in their own columns, with secrets replaced by a mark."""
    clean = score_texts(docs, lambda: lambda content: (redacted(content),), {"clean": "string"}, None, text)
    return clean.select(*[F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c)
                          for c in docs.columns])
