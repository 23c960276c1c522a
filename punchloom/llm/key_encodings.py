"""Structural detection of secret keys and signed tokens. This code runs on executors.

Every length field in an encoding must match exactly, which almost never happens with random bytes.
Public keys and certificates are also well formed, but have different structures and are not secrets.
"""

import base64
import json
from collections.abc import Iterator
from contextlib import suppress

# Tags of the ASN.1 types in DER (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes for password-based encryption (PKCS #5 and #12) and for PKCS #7.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7 = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP (RFC 4880) secret-key packet tags and public-key algorithm ids.
_PGP_SECRET_PACKETS = (5, 7)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518 and 8037).
_SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{rsa}{bits}": range(128, 2049) for rsa in ("RS", "PS") for bits in (256, 384, 512)
}


class _ByteReader:
    """Sequential byte reader. Reading past the end raises ``ValueError``, like any parse error."""

    def __init__(self, content: bytes | memoryview):
        self.rest = memoryview(content)

    def take(self, count: int) -> memoryview:
        if count > len(self.rest):
            raise ValueError("a stated length runs past the end")
        chunk, self.rest = self.rest[:count], self.rest[count:]
        return chunk

    def number(self, width: int) -> int:
        return int.from_bytes(self.take(width))

    def counted(self) -> memoryview:
        return self.take(self.number(4))


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), "-_", validate=True
        )
    except ValueError:
        return b""


def detect_key_kind(content: bytes) -> str | None:
    """Return the key kind if ``content`` as a whole encodes a secret key, otherwise ``None``."""
    for detect in (
        _detect_der_key,
        _detect_openssh_key,
        _detect_pgp_key,
        _detect_json_web_key,
    ):
        with suppress(ValueError):
            if kind := detect(content):
                return kind
    return None


def detect_token_kind(parts: list[str]) -> str | None:
    """Classify base64 ``parts`` as a signed (``jwt``) or encrypted (``jwe``) token, or ``None``."""
    header = _parse_json_object(from_base64(parts[0]))
    algorithm = header.get("alg")
    last_part = from_base64(parts[-1])
    if not isinstance(algorithm, str):
        return None
    if len(parts) == 3 and from_base64(parts[1]):
        return (
            "jwt" if len(last_part) in _SIGNATURE_LENGTHS.get(algorithm, ()) else None
        )
    has_jwe_layout = (
        len(parts) == 5
        and len(from_base64(parts[2])) in (12, 16, 24)
        and len(last_part) >= 16
    )
    return "jwe" if has_jwe_layout and "enc" in header else None


def is_basic_auth_credentials(content: bytes) -> bool:
    """Return whether ``content`` has the ``user:password`` format of HTTP Basic authentication."""
    try:
        credentials = content.decode()
    except ValueError:
        return False
    return ":" in credentials and len(credentials) > 2 and credentials.isprintable()


def _der_items(content: bytes | memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield the tag and value of each top-level DER item."""
    reader = _ByteReader(content)
    while reader.rest:
        tag, length = reader.take(2)
        if length == 0x80:
            raise ValueError("DER has no indefinite lengths")
        yield tag, reader.take(
            reader.number(length - 0x80) if length > 0x80 else length
        )


def _der_sequence(content: bytes | memoryview) -> tuple[list[int], list[memoryview]]:
    """Parse ``content`` as one DER sequence into tags and values, validating all nested items."""
    ((tag, body),) = _der_items(content)
    if tag != _SEQUENCE:
        raise ValueError("not a sequence")
    unchecked = [body]
    while unchecked:
        level = unchecked.pop()
        unchecked.extend(
            value for tag, value in _der_items(level) if tag & _CONSTRUCTED
        )
    items = list(_der_items(body))
    return [tag for tag, _ in items], [value for _, value in items]


def _der_object_identifier(sequence: memoryview) -> bytes:
    """Return the object identifier at the start of a sequence body."""
    (tag, value), *_ = _der_items(sequence)
    if tag != _OID:
        raise ValueError("no object identifier")
    return bytes(value)


def _detect_der_key(content: bytes) -> str | None:
    """Detect PKCS #1, PKCS #8, PKCS #12, SEC 1 and OpenSSL DSA keys."""
    tags, values = _der_sequence(content)
    integers = [
        int.from_bytes(value) for tag, value in zip(tags, values) if tag == _INTEGER
    ]
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, p, q, *_ = integers
        is_consistent = version <= 1 and 1 < p * q <= modulus and modulus % (p * q) == 0
        return "rsa_key" if is_consistent else None
    if tags == [_INTEGER] * 6:
        version, p, q, _, _, secret = integers
        return "dsa_key" if version == 0 and 0 < secret < q < p and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}:
        return "ec_key" if integers[0] == 1 and 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and _der_object_identifier(values[1]):
        return (
            "pkcs8_key"
            if integers[0] <= 1 and len(list(_der_items(values[2]))) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _der_object_identifier(values[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if tags[:2] == [_INTEGER, _SEQUENCE] and integers[0] == 3:
        return (
            "key_store"
            if _der_object_identifier(values[1]).startswith(_PKCS7)
            else None
        )
    return None


def _detect_openssh_key(content: bytes) -> str | None:
    reader = _ByteReader(content)
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return None
    cipher, _kdf_name, _kdf_options = (reader.counted() for _ in range(3))
    public_keys = [reader.counted() for _ in range(reader.number(4))]
    private_section = _ByteReader(reader.counted())
    # An unencrypted private section starts with two equal check integers. An encrypted one may be
    # followed by an authentication tag.
    if cipher == b"none":
        is_valid = (
            private_section.number(4) == private_section.number(4) and not reader.rest
        )
    else:
        is_valid = len(reader.rest) in (0, 16)
    return "openssh_key" if public_keys and is_valid else None


def _pgp_packets(content: bytes) -> Iterator[tuple[int, memoryview]]:
    reader = _ByteReader(content)
    while reader.rest:
        header = reader.number(1)
        if not header & 0x80:
            raise ValueError("not a packet")
        if not header & 0x40:
            yield header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
            continue
        length = reader.number(1)
        if length == 255:
            length = reader.number(4)
        elif length >= 192:
            length = (length - 192 << 8) + reader.number(1) + 192
        yield header & 0x3F, reader.take(length)


def _detect_pgp_key(content: bytes) -> str | None:
    (tag, body), *_ = _pgp_packets(content)
    version, *_created, algorithm = _ByteReader(body).take(6)
    is_secret = (
        tag in _PGP_SECRET_PACKETS
        and 4 <= version <= 6
        and algorithm in _PGP_ALGORITHMS
    )
    return "pgp_key" if is_secret else None


def _detect_json_web_key(content: bytes) -> str | None:
    """Detect a JSON Web Key that has a private (``d``) or symmetric (``k``) key parameter."""
    key = _parse_json_object(content)
    secret = key.get("k" if key.get("kty") == "oct" else "d")
    is_secret = (
        "kty" in key and isinstance(secret, str) and len(from_base64(secret)) >= 16
    )
    return "json_key" if is_secret else None


def _parse_json_object(content: bytes) -> dict:
    if content.lstrip().startswith(b"{"):
        with suppress(ValueError, RecursionError):
            return json.loads(content)
    return {}
