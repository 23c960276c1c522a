import base64
import hashlib
import json
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punchloom.llm import jobs
from punchloom.llm.key_encodings import detect_key_kind
from punchloom.llm.secret_scan import find_secrets, mask_secrets, secret_spans
from tests.llm import credentials as made
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.llm.credentials import JWT, KEYS, armoured, b64, noise, url64
from tests.support import assert_same_rows, collect_tuples

# All credentials in this file are synthetic test data.
PEM = armoured("RSA PRIVATE KEY", made.RSA)
LEGACY_ENCRYPTION_HEADER = (
    f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
)
KEY_ENCODERS = {
    "armoured": lambda key: armoured("PRIVATE KEY", key),
    "with header and checksum": lambda key: armoured(
        "KEY", key, "Version: One-2\n\n", "=AbCd\n"
    ),
    "indented, with CRLF": lambda key: armoured("KEY", key).replace("\n", "\r\n    "),
    "on one line": lambda key: armoured("KEY", key).replace("\n", " "),
    "in JSON": lambda key: json.dumps(armoured("KEY", key))[1:-1],
    "in source code": lambda key: armoured("KEY", key).replace("\n", '\\n" +\n  "'),
    "base64": b64,
    "base64 for URLs": url64,
    "wrapped": made.wrapped,
    "hexadecimal": lambda key: key.hex(),
    "upper-case hexadecimal": lambda key: f"0x{key.hex().upper()}",
    "encoded thrice": lambda key: b64(f"tls.key: {b64(armoured('KEY', key))}\n"),
}
SECRET_CASES = [
    *(
        (kind, encode(key))
        for kind, key in KEYS.items()
        for encode in KEY_ENCODERS.values()
    ),
    (
        "encrypted_key",
        armoured("RSA PRIVATE KEY", noise(320), LEGACY_ENCRYPTION_HEADER),
    ),
    ("jwt", JWT),
    ("jwt", b64(JWT)),
    ("jwe", made.JWE),
    ("json_key", made.JSON_KEY),
    ("json_key", '{"kty": "oct", "k": "%s"}' % url64(noise(16))),
]
NON_SECRET_CASES = [
    armoured("PUBLIC KEY", made.PUBLIC_KEY),
    armoured("CERTIFICATE", made.CERTIFICATE),
    armoured("RSA PRIVATE KEY", noise(600)),
    armoured("RSA PRIVATE KEY", made.RSA[:-1]),
    armoured("RSA PRIVATE KEY", made.RSA[:20] + b"?" + made.RSA[21:]),
    armoured("RSA PRIVATE KEY", noise(321), LEGACY_ENCRYPTION_HEADER),
    armoured("PGP PUBLIC KEY BLOCK", b"\x99" + KEYS["pgp_key"][1:]),
    armoured("OPENSSH PRIVATE KEY", KEYS["openssh_key"].replace(b"same", b"else", 1)),
    "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----",
    f"ssh-ed25519 {b64(made.SSH_PUBLIC_KEY)}",
    f"data:image/png;base64,{b64(noise(3000))}",
    JWT[:-4],
    f"{url64({'alg': 'none'})}.{url64({'sub': 'nobody'})}.",
    f"{url64({'alg': ['HS256']})}.{url64({'sub': 'nobody'})}.{url64(noise(32))}",
    "eyewitness_accounts.chapter.one",
    json.dumps({"kty": "OKP", "x": url64(noise(32))}),
    "Basic training and basic concepts",
]


def confirmed(text: str) -> list[tuple[str, str]]:
    return [(s.kind, text[s.start : s.end]) for s in secret_spans(text) if s.confirmed]


def reference_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Find assignment, access key and hex spans using the simplest possible regexes."""
    name_pattern = "password|passwd|secret|token|api_?key"
    name_pattern = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", name_pattern
    )
    rules = [
        (
            "assign",
            rf"""({name_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_confirms_every_encoding_with_exact_offsets(spark):
    prefixes = ["", "é😀 key=", "text\n", '"\\n']
    rows = [
        (n, f"{prefixes[n % 4]}{secret}\nThe end.")
        for n, (_, secret) in enumerate(SECRET_CASES)
    ]
    secrets_df = find_secrets(documents(spark, rows)).selectExpr(
        "text", "inline(secrets)"
    )
    secrets_df = secrets_df.filter("confirmed").selectExpr(
        "kind", "substr(text, start + 1, end - start)"
    )
    assert_same_rows(collect_tuples(secrets_df), SECRET_CASES)


@pytest.mark.parametrize("text", NON_SECRET_CASES, ids=range(len(NON_SECRET_CASES)))
def test_non_secrets_are_not_confirmed(text):
    assert confirmed(text) == []


def test_adjacent_secrets_are_reported_separately():
    pkcs8_key = b64(KEYS["pkcs8_key"])
    ec_key = KEYS["ec_key"].hex()
    login = b64("nobody:nothing")
    text = f"{pkcs8_key}\n{ec_key}\nSee {JWT}.{JWT}... Authorization: Basic {login}"
    kinds = ["pkcs8_key", "ec_key", "jwt", "jwt", "login"]
    assert confirmed(text) == list(zip(kinds, [pkcs8_key, ec_key, JWT, JWT, login]))


def test_assignment_span_starts_at_name_and_requires_min_value_length():
    spans = secret_spans(f'😀 Token = "{"ab" * 12}" password=short')
    assert spans == [("assign", 2, 35, False), ("hex", 11, 35, False)]


def test_random_bytes_are_not_detected_as_keys():
    rng = random.Random(1)
    assert not any(
        detect_key_kind(rng.randbytes(rng.randrange(200))) for _ in range(50_000)
    )


@settings(deadline=None, max_examples=300)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=3))
def test_parser_handles_corrupted_and_truncated_keys(key, offset, replacement):
    assert detect_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *KEYS,
    )
    assert detect_key_kind(key[: -1 - offset]) is None


@pytest.mark.parametrize(
    "piece",
    [
        "-----BEGIN A-----",
        "A",
        "token ",
        f"ey{'A' * 16}.",
        '{"kty"',
        "QUFB" * 16 + "\n",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    assert confirmed(piece * (500_000 // len(piece))) == []
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(("core", "kinds"), [(JWT, ["jwt"]), (prose(20, 0), [])])
def test_nested_base64_layers_are_each_decoded_once(core, kinds):
    for _ in range(26):
        core = base64.encodebytes(core.encode()).decode()
    assert [kind for kind, _ in confirmed(core)] == kinds


def test_job_matches_reference_patterns(spark, sample_dir, tmp_path):
    fragments = """token Token: secret= API_KEY apikey passwd" ſecret= toKen= ' " = : abc 123456 é
        AKIA ABCDEFGH 0123456789ab cafe""".split()
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=25)) for _ in range(2000)
    ]
    texts += [
        f"{prose(200_000, 1)} AKIA{'Z' * 16} secret: token: abcdefgh",
        f"token={JWT}",
    ]
    rows = [
        *read_stored_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
    ]
    rows += enumerate(texts, 10_000)

    def make_expected_row(doc_id: int | None, text: str) -> tuple:
        spans = reference_pattern_spans(text)
        kinds = [kind for kind, _, _ in spans]
        jwt_spans = [("jwt", 6, len(text))] if JWT in text else []
        pattern_summary, full_summary = (
            ",".join("%s:%d:%d" % span for span in s)
            for s in (spans, spans + jwt_spans)
        )
        counts = map(kinds.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(pattern_summary.encode()).hexdigest(),
            full_summary,
            len(jwt_spans),
        )

    result = jobs.secret_scan(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        collect_tuples(result),
        [make_expected_row(doc_id, text or "") for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("confirmed_only", "left"),
    [(False, "#, token=# or password: #!"), (True, "#, token=# or password: letmein!")],
)
def test_overlapping_spans_are_masked_once(spark, confirmed_only, left):
    docs = documents(
        spark, [*EDGE_CASE_DOCS, (1, f"{PEM}, token={JWT} or password: letmein!")]
    )
    masked_df = mask_secrets(docs, confirmed_only=confirmed_only, mask="#")
    assert_same_rows(
        collect_tuples(masked_df),
        [(*row, None, *CONFLICTING_COLUMNS) for row in [*EDGE_CASE_DOCS, (1, left)]],
    )
