"""Find secrets in texts, confirming encoded ones by their structure.

Plain patterns find assigned passwords and tokens, access key ids and long hex strings.
Runs of base64 or hex that could hold a key are decoded and reported only if their content
parses as one: a private or public key whose nested lengths add up, a key in the SSH wire
format, or a signed token whose header and payload are JSON objects.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from hashlib import sha256

from pyspark.sql import DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns

#: Kinds in the order that settles equal starts; the first three are the plain patterns.
KINDS = ("assign", "access", "hex", "signed_token", "key_block", "ssh_key", "encoded_key", "hex_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ANY_HEX = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{64,}(?![0-9A-Za-z])")
SIGNED = re.compile(r"(?<![\w.-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)(?![\w-])", re.ASCII)
#: Lines such as ``Proc-Type: 4,ENCRYPTED`` may precede the key itself.  Inside quoted strings, line
#: ends and slashes are escaped, at times more than once.
BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}KEY)-----((?:(?:\s|\\+[nrt])*[A-Za-z-]{1,40}: [^\r\n\\]{0,200})*)"
                   r"((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+?)-----END \1-----", re.ASCII)
ESCAPED_SPACE = re.compile(r"\\+[nrt]")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{44,}|[A-Za-z0-9_-]{44,})={0,2}(?![A-Za-z0-9+/_=-])")

Span = tuple[str, int, int]


def _decode(text: str) -> bytes:
    """The bytes of base64 text of either alphabet, with or without padding; empty if it is none."""
    plain = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data) or data[at] == 0:
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
            if size < 0x80:
                return None
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE, EXPLICIT_0 = 0x02, 0x03, 0x04, 0x06, 0x30, 0xA0


def is_encoded_key(data: bytes) -> bool:
    """Whether bytes are a private or public key in one of the standard nested encodings."""
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = _elements(outer[0][1])
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if len(tags) >= 2 and set(tags) == {INTEGER}:  # bare numbers of an RSA or DSA key
        return max(len(value) for _, value in parts) >= 32
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # version, algorithm, private key
        inner = _elements(parts[1][1])
        return bool(inner) and inner[0][0] == OBJECT_ID and len(parts[2][1]) >= 16
    if tags == [SEQUENCE, BITS]:  # algorithm, public key
        inner = _elements(parts[0][1])
        return bool(inner) and inner[0][0] == OBJECT_ID and len(parts[1][1]) >= 32
    if tags == [SEQUENCE, OCTETS]:  # encryption scheme, encrypted private key
        inner = _elements(parts[0][1])
        return bool(inner) and inner[0][0] == OBJECT_ID and len(parts[1][1]) >= 32
    return tags[:2] == [INTEGER, OCTETS] and parts[0][1] == b"\x01" and len(parts[1][1]) >= 16  # curve key


def _fields(data: bytes, count: int) -> list[bytes] | None:
    """The first ``count`` fields that each follow their 32-bit length, or None."""
    found, at = [], 0
    for _ in range(count):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if at > len(data) or at + size > len(data):
            return None
        found.append(data[at:at + size])
        at += size
    return found


def is_ssh_key(data: bytes) -> bool:
    """Whether bytes are an SSH key: the private key container, or a public key's named fields."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        return _fields(data[len(magic):], 3) is not None
    named = _fields(data, 2)
    return bool(named) and re.fullmatch(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]{2,60}", named[0]) is not None


def is_ciphertext(data: bytes) -> bool:
    """Whether bytes can be a key encrypted as a whole: full cipher blocks, as many as a short key fills."""
    return len(data) >= 32 and len(data) % 8 == 0


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first two parts of a dotted token are JSON objects and the first names an algorithm."""
    try:
        head, body = json.loads(_decode(header)), json.loads(_decode(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def base_spans(text: str) -> list[Span]:
    """Spans of the plain patterns."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]


def confirmed_spans(text: str) -> list[Span]:
    """Spans of encoded secrets whose structure was parsed."""
    spans = []
    if "." in text:
        spans += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    taken = []
    for m in BLOCK.finditer(text) if "-----BEGIN" in text else ():
        data = _decode(ESCAPED_SPACE.sub("", m[3]).replace("\\", ""))
        if is_encoded_key(data) or is_ssh_key(data) or "ENCRYPTED" in m[2] and is_ciphertext(data):
            spans.append(("key_block", *m.span()))
            taken.append(m.span())
    for m in BASE64.finditer(text):
        if any(a <= m.start() < b for a, b in taken):
            continue
        data = _decode(m[0])
        if is_ssh_key(data):
            spans.append(("ssh_key", *m.span()))
        elif is_encoded_key(data):
            spans.append(("encoded_key", *m.span()))
    for m in ANY_HEX.finditer(text):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        if is_encoded_key(data) or is_ssh_key(data):
            spans.append(("hex_key", *m.span()))
    return spans


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def render(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined; code points, the end exclusive."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span], mask: str = "[SECRET]") -> str:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in in_order(spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan_worker() -> TextWorker:
    def scan(text: str) -> tuple:
        base = base_spans(text)
        kinds = [kind for kind, _, _ in base]
        spans = in_order(base + confirmed_spans(text))
        return (*map(kinds.count, KINDS[:3]), sha256(render(in_order(base)).encode()).hexdigest(),
                render(spans), redact(text, spans) if spans else text)

    return lambda texts: list(zip(*map(scan, texts)))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of the plain patterns, all ``spans`` and ``redacted_text``.

    ``base_sha256`` is the digest of the plain patterns' spans.  Null and empty texts have no
    spans and an empty redacted text.  Columns that already have these names are replaced.
    """
    return add_text_columns(docs, text_col, "n_assign long, n_access long, n_hex long, "
                            "base_sha256 string, spans string, redacted_text string", _scan_worker)
