"""Fake keys and tokens for tests, generated from seeded random bytes. None grants any access."""

import base64
import json
import random
import textwrap


def noise(count: int, seed: object = 0) -> bytes:
    return random.Random(f"{count}/{seed}").randbytes(count)


def b64(content: bytes | str) -> str:
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def url64(content: bytes | dict) -> str:
    content = json.dumps(content).encode() if isinstance(content, dict) else content
    return base64.urlsafe_b64encode(content).decode().rstrip("=")


def wrapped(content: bytes) -> str:
    return "\n".join(textwrap.wrap(b64(content), 64))


def armoured(label: str, content: bytes, header: str = "", footer: str = "") -> str:
    return f"-----BEGIN {label}-----\n{header}{wrapped(content)}\n{footer}-----END {label}-----"


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_algorithm_identifier(oid_hex: str, *parameters: bytes) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)), *parameters)


def counted(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


P, Q, D = (int.from_bytes(noise(64, name)) for name in "pqd")
RSA = encode_der(0x30, integers(0, P * Q, 65537, D, P, Q, D % P, D % Q, D))
RSA_ALGORITHM = encode_algorithm_identifier("2a864886f70d010101", encode_der(5))
PUBLIC_KEY = encode_der(
    0x30, RSA_ALGORITHM, encode_der(3, b"\0", encode_der(0x30, integers(P * Q, 65537)))
)
CERTIFICATE = encode_der(
    0x30,
    encode_der(0x30, integers(7), PUBLIC_KEY),
    RSA_ALGORITHM,
    encode_der(3, noise(129)),
)
SSH_PUBLIC_KEY = counted(b"ssh-ed25519", noise(32))
SSH_HEADER = b"openssh-key-v1\0" + counted(b"none", b"none", b"") + (1).to_bytes(4)
PGP_BODY = b"\x04" + noise(4) + b"\x16" + noise(250)

KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, integers(0, 2 * P * Q + 1, Q, 2, D, Q - 5)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, noise(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d", encode_der(0x30)),
        encode_der(4, noise(144)),
    ),
    "key_store": encode_der(
        0x30,
        integers(3),
        encode_algorithm_identifier("2a864886f70d010701", encode_der(4, noise(300))),
    ),
    "openssh_key": SSH_HEADER + counted(SSH_PUBLIC_KEY, b"same" * 2 + noise(128)),
    "pgp_key": b"\x95"
    + len(PGP_BODY).to_bytes(2)
    + PGP_BODY
    + b"\xcd\xc0\x08"
    + noise(200),
}
JWT = ".".join(
    map(url64, ({"alg": "HS256", "typ": "JWT"}, {"sub": "nobody"}, noise(32)))
)
JWE = ".".join(
    map(url64, ({"alg": "dir", "enc": "A128GCM"}, b"", noise(12), noise(9), noise(16)))
)
JSON_KEY = json.dumps(
    {"kty": "OKP", "x": url64(noise(32, "x")), "d": url64(noise(32, "d"))}
)
