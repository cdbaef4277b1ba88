"""Forms in which keys and tokens come.  All are made up: numbers without meaning in the
structure of a key."""

from __future__ import annotations

import base64
import json
import textwrap
import time

import pytest

pytest.importorskip("pdforge.llm")

from pdforge.llm import secret_scan


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big") if size > 255 else bytes([0x81, size])) + content


def number(size: int, fill: int = 5) -> bytes:
    return der(2, bytes([fill]) * size)


RSA = der(0x30, der(2, b"\0") + b"".join(number(n, k + 1) for k, n in enumerate([256, 3, 256, 128, 128, 128, 128, 128])))
DSA = der(0x30, der(2, b"\0") + b"".join(number(n, k + 1) for k, n in enumerate([128, 20, 128, 128, 20])))
CIPHER = der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")) + der(0x30, b""))
ENCRYPTED = der(0x30, CIPHER + der(4, bytes(range(200))))


def text_of(key: bytes) -> str:
    return base64.b64encode(key).decode()


def pem(kind: str, key: bytes, headers: str = "") -> str:
    return "\n".join([f"-----BEGIN {kind}PRIVATE KEY-----", *([headers + "\n"] if headers else []), *textwrap.wrap(text_of(key), 64), f"-----END {kind}PRIVATE KEY-----"])


def token() -> str:
    encode = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{encode({'alg': 'HS256'})}.{encode({'sub': 'nobody'})}.{'A' * 43}"


def found(text: str) -> list[tuple[str, str]]:
    return [(s.kind, text[s.start : s.end]) for s in secret_scan.find_secrets(text) if s.kind in secret_scan.CONFIRMED]


LEGACY = pem("RSA ", bytes(range(240)), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF")


@pytest.mark.parametrize("key", [pem("RSA ", RSA), pem("DSA ", DSA), pem("ENCRYPTED ", ENCRYPTED), LEGACY])
def test_framed_keys(key):
    assert found(f"see\n{key}\nend") == [("pem_key", key)]
    escaped = json.dumps({"key": key})
    assert [k for k, _ in found(escaped)] == ["pem_key"]


@pytest.mark.parametrize("key", [RSA, DSA, ENCRYPTED])
@pytest.mark.parametrize("width", [64, 76, 10_000])
def test_keys_without_a_frame(key, width):
    wrapped = "\n".join(textwrap.wrap(text_of(key), width))
    assert found(f"key:\n{wrapped}\nand more words\n{wrapped}\n") == [("der_key", wrapped)] * 2
    assert [k for k, _ in found(json.dumps(f"key:\n{wrapped}\nand more"))] == ["der_key"]
    assert found(f"key:\n{wrapped[:-30]}") == []


@pytest.mark.parametrize("before", ["", " ", ".", "-", "_", "=", "\\n", "\\\\n", "eyJhbGciOiJub25l."])
def test_tokens_after_any_punctuation(before):
    assert found(f"x {before}{token()} end") == [("signed_token", token())]


def test_other_encoded_text_is_left_alone():
    certificate = der(0x30, der(0x30, number(9)) + der(0x30, der(6, b"\x2a\x86")) + der(3, b"\0" * 128))
    digest = der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201"))) + der(4, b"\1" * 32))
    for data in (certificate, digest, bytes(range(256))):
        assert found(text_of(data)) == found("\n".join(textwrap.wrap(text_of(data), 64))) == []
    assert found(LEGACY.replace("DEK-Info", "Key-Info")) == []


def test_long_texts_take_time_in_proportion():
    start = time.process_time()
    for text in ("eyJ." * 100_000, "-----BEGIN RSA PRIVATE KEY-----\n" * 20_000, (text_of(RSA)[:60] + "\n") * 10_000, f"{token()} " * 5_000):
        secret_scan.find_secrets(text)
    assert time.process_time() - start < 30
