"""Secrets in texts against plain patterns. Every secret here is made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.conftest import ODD
from tradepanel.llm import secret_scan

ALLOWED = re.compile("|".join(secret_scan.ALLOWED))
RANDOM = "".join(random.Random(5).choices(string.ascii_letters + string.digits, k=40))
DIGEST = sha256(b"made up").hexdigest()
TEXTS = [
    *ODD, f"key {RANDOM} end", f'Password: "{RANDOM[:9]}" passwd=short SECRET = {DIGEST}', "AKIA" + "Z9" * 8 + " AKIA123", f"{DIGEST[:31]} {DIGEST[:32]}",
    "token=token:abcdefgh token:token:abcdefghijk", "toKen = abcdefghij ſecret = abcdefghij", "api_key=" + "a" * 30_000,
]


def base(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(match.start(), 0, match.end()) for match in assign.finditer(text) if len(match[2]) >= 8]
    found += [(match.start(), 1, match.end()) for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16]
    found += [(match.start(), 2, match.end()) for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32]
    return [f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def test_known_forms_equal_plain_patterns(documents):
    found = {row.doc_id: row for row in secret_scan.find_secrets(documents(TEXTS)).collect()}
    for number, text in enumerate(TEXTS):
        row, expected = found[number], base(text or "")
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span and not span.startswith("random")] == expected
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(span.startswith(kind) for span in expected) for kind in secret_scan.BASE_KINDS)
    assert found[10].spans == "random:4:44" and found[10].redacted == "key [RANDOM] end"
    assert found[0].redacted is None and found[3].redacted == "word"


@pytest.mark.parametrize("alphabet, bits", [("0123456789abcdef", 3.0), (string.ascii_letters + string.digits, 3.75), ("ab1", 1.5)])
def test_sliding_entropy_equals_each_window_alone(alphabet, bits):
    width = secret_scan.WINDOW
    for seed in range(20):
        text = "".join(random.Random(seed).choices(alphabet, k=90)) + "a" * 30 + "".join(random.Random(-seed).choices(alphabet, k=30))
        covered = set()
        for start in range(3, len(text) - width + 1):
            counts = Counter(text[start : start + width]).values()
            if -sum(count / width * math.log2(count / width) for count in counts) >= bits - 1e-9 and re.search("[0-9]", text[start : start + width]):
                covered.update(range(start, start + width))
        parts = list(secret_scan.random_parts(text, 3, len(text), bits, ["digit"]))
        assert {place for start, end in parts for place in range(start, end)} == covered


@pytest.mark.parametrize("text", [
    "internationalizationOfEverythingElse", "see https://example.org/a/" + RANDOM, "id 123e4567-e89b-12d3-a456-426614174000", "sha512-" + RANDOM, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "12345678901234567890123456789", "get_element_by_identifier_and_name_2", "x" * 200_000,
])
def test_strings_that_are_no_secrets(text):
    assert secret_scan.find_spans(text, ALLOWED) == []


def test_allow_list_is_an_argument(documents):
    found = secret_scan.find_secrets(documents([f"key {RANDOM}"]), allowed=[RANDOM[:5]]).first()
    assert found.n_random == 0
    assert secret_scan.find_secrets(documents([f"sha512-{RANDOM}"]), allowed=[]).first().n_random == 1
    assert secret_scan.find_secrets(documents([]).limit(0)).count() == 0


def test_most_random_keys_are_found():
    rng = random.Random(6)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(2000)]
    assert sum(bool(secret_scan.find_spans(key, ALLOWED)) for key in keys) > 1980
