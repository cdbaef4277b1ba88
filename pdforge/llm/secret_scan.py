"""Secrets in texts, confirmed by their structure.

Known formats (assignments to password-like names, access key ids, long hex
numbers) are reported as found.  Other encoded text is reported only when it
decodes to something that is a key or token: DER structures whose nested lengths
fit, also encrypted or wrapped over lines, OpenSSH private keys, and signed tokens with
a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ["assign", "access", "hex"]
# Object identifiers of password-based encryption begin so (PKCS #5 and PKCS #12).
PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
CONFIRMED = ["pem_key", "der_key", "ssh_key", "signed_token"]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Inside quoted strings, line ends and slashes can be escaped, also more than once.
_ESCAPED = re.compile(r"\\+(?:[nrt]|(?=/))")
_PEM = re.compile(
    r"-----BEGIN (?P<kind>[A-Z ]*)PRIVATE KEY-----(?P<headers>(?:(?:\s|\\+[nrt])+[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[\w ,.+/=-]*+)*+)"
    r"(?P<key>(?:[A-Za-z0-9+/=\s]|\\+[nrt/])+?)-----END (?P=kind)PRIVATE KEY-----"
)
# Such headers come with an encrypted key: the cipher, and where it starts from in hexadecimal.
_CIPHER = re.compile(r"DEK-Info: *[A-Z0-9-]+,[0-9A-Fa-f]{16,}")
# A letter or digit before a token would belong to it, unless it ends an escaped line end.
_TOKEN = re.compile(r"(?:(?<![A-Za-z0-9])|(?<=\\[nrt]))eyJ[\w-]++\.[\w-]++\.[\w-]++", re.A)
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
# What base64 text is made of when it is wrapped over lines.
_PIECE = re.compile(r"([A-Za-z0-9+/]+)|\s+|\\+[nrt]")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of each DER value in ``data``, or None unless their lengths fill
    it exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_der_key(data: bytes) -> bool:
    """True for a DER private key: one sequence that starts with a small version
    number, then an RSA modulus with its exponents, DSA parameters with the key, an EC
    secret, or an algorithm with a wrapped key; or one of a password-based cipher and
    the encrypted key."""
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    fields = der_values(outer[0][1])
    if fields and [tag for tag, _ in fields] == [0x30, 0x04]:
        cipher = der_values(fields[0][1])
        return bool(cipher) and cipher[0][0] == 0x06 and cipher[0][1].startswith(PASSWORD_CIPHERS)
    if not fields or len(fields) < 3 or fields[0][0] != 0x02 or len(fields[0][1]) != 1:
        return False
    tags = [tag for tag, _ in fields]
    if tags[:9] == [0x02] * 9:
        return True
    if tags == [0x02] * 6 and len(fields[1][1]) >= 64 and 20 <= len(fields[2][1]) <= 33:
        return True
    if tags[1] == 0x04 and len(fields[1][1]) in (28, 32, 48, 66):
        return True
    algorithm = der_values(fields[1][1]) if tags[1] == 0x30 else None
    return bool(algorithm) and algorithm[0][0] == 0x06 and tags[2] == 0x04


def is_ssh_key(data: bytes) -> bool:
    """True for an OpenSSH private key: its magic text, then length-prefixed fields."""
    magic, at = b"openssh-key-v1\0", 15
    if not data.startswith(magic):
        return False
    for _ in range(3):  # cipher, key derivation and its options
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_signed_token(text: str) -> bool:
    """True for three base64url parts: a JSON header naming an algorithm, a JSON
    object, and a signature."""
    try:
        parts = [base64.urlsafe_b64decode(p + "=" * (-len(p) % 4)) for p in text.split(".")]
        header, claims = json.loads(parts[0]), json.loads(parts[1])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header and isinstance(claims, dict) and len(parts[2]) >= 16


def _key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def _decoded(text: str) -> bytes:
    text = "".join(text.split())
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _wrapped_key(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of a base64 key that goes on over further lines from ``start``.  Its
    first bytes say how long it is, except for OpenSSH keys, which take all that follows."""
    head = _decoded(text[start : start + 20])
    if head[:2] == b"\x30\x82":
        needed = -(-(int.from_bytes(head[2:4], "big") + 4) * 4 // 3)
    elif head[:2] == b"\x30\x81":
        needed = -(-(head[2] + 3) * 4 // 3)
    elif head.startswith(b"openssh-key-v1"):
        needed = 1 << 16
    else:
        return None
    parts, end, piece = [], start, _PIECE.match(text, start)
    while piece and needed:
        if piece[1]:
            parts.append(piece[1][:needed])
            needed, end = needed - len(parts[-1]), piece.start() + len(parts[-1])
        piece = _PIECE.match(text, piece.end())
    kind = _key_kind(_decoded("".join(parts)))
    return (kind, end + len(re.match("={0,2}", text[end : end + 2])[0])) if kind else None


def _signed_tokens(text: str) -> Iterator[Span]:
    at = 0
    while m := _TOKEN.search(text, at):
        found = is_signed_token(m[0])
        at = m.end() if found else m.start() + 3
        if found:
            yield Span("signed_token", *m.span())


def _is_pem_key(m: re.Match) -> bool:
    data = _decoded(_ESCAPED.sub("", m["key"]))
    return bool(_key_kind(data)) or bool(_CIPHER.search(m["headers"])) and len(data) >= 32 and len(data) % 8 == 0


def known_formats(text: str) -> list[Span]:
    """Spans of the known formats, by start."""
    found = []
    if "=" in text or ":" in text:
        found += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, FORMATS.index(s.kind)))


def confirmed_secrets(text: str) -> list[Span]:
    """Spans of encoded text that decodes to a key or token."""
    found = []
    if "-----BEGIN" in text:
        found += [Span("pem_key", *m.span()) for m in _PEM.finditer(text) if _is_pem_key(m)]
    if "eyJ" in text:
        found += _signed_tokens(text)
    framed, read_to = sorted(s[1:] for s in found), 0
    for m in _BASE64.finditer(text):
        # An escaped line end before the key leaves its letter at the front.
        start = m.start() + (text[m.start() - 1 : m.start() + 1] in ("\\n", "\\r", "\\t"))
        inside = framed[max(0, bisect_right(framed, (start, len(text))) - 1) :][:1]
        if start < read_to or any(a <= start < b for a, b in inside):
            continue
        kind = _key_kind(_decoded(text[start : m.end()]))
        if key := (kind, m.end()) if kind else _wrapped_key(text, start):
            found.append(Span(key[0], start, key[1]))
            read_to = key[1]
    for m in _LONG_HEX.finditer(text):
        if kind := _key_kind(bytes.fromhex(m[0])):
            found.append(Span(kind, *m.span()))
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text, by start; spans of different kinds may overlap."""
    text = text or ""
    kinds = FORMATS + CONFIRMED
    return sorted(known_formats(text) + confirmed_secrets(text), key=lambda s: (s.start, kinds.index(s.kind)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``, an array of (kind, start, end) in code points,
    replacing one of that name.  Null and empty texts have none; every row is
    scanned whole and on its own."""
    columns = [c for c in docs.columns if c != "secrets"]
    span = "struct<kind:string,start:int,end:int>"
    schema = docs.select(*columns, F.lit(None).cast(f"array<{span}>").alias("secrets")).schema
    at = columns.index("text")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_secrets(t.as_py())] for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, spans)], [*batch.schema.names, "secrets"])

    return docs.select(*columns).mapInArrow(scanned, schema)
