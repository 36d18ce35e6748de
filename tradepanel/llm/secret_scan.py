"""Secrets in texts: known forms, and strings too random to be words.

A window slides over each long unbroken string. The Shannon entropy of its characters is kept
up to date by adding the character that comes in and taking away the one that leaves, so a
string of any length is read once. What counts as random depends on the class of characters
that the string is made of. Strings on an allow-list are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradepanel.llm.personal_data import listed, redact
from tradepanel.llm.texts import map_texts

#: The order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

#: A value given to a name such as "password"; it counts from 8 characters on.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
#: Characters of a class, the entropy in bits from which a window is random, and the kinds
#: of character that it must hold. Random strings reach about 3.5 and 4.0 bits, words 3.3.
CLASSES = (
    (re.compile(r"[0-9a-f]{%d,}|[0-9A-F]{%d,}" % (WINDOW, WINDOW)), 3.0, ("digit", "letter")),
    (re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW), 3.75, ("digit", "lower", "upper")),
)
#: Random-looking strings that are no secrets: identifiers, digests given as such, addresses
#: of pages, embedded files and runs of the alphabet.
ALLOWED = (
    r"\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b",
    r"\b(?:sha\d{1,3}|md5|commit|integrity)[ :=-]{1,3}[A-Za-z0-9+/=_-]+",
    r"\b[a-z][a-z0-9+.-]{0,20}://[^\s\"'<>]+",
    r"\bdata:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",
    r"[A-Za-z0-9+/_-]*(?:abcdefgh|ABCDEFGH|01234567|12345678)[A-Za-z0-9+/_-]*",
)

#: Growth of the sum of n * log2(n) when a count goes from n to n + 1, in units of 2**-32:
#: whole numbers, so adding and taking away leaves no rounding errors.
GROWTH = [round(((n + 1) * log2(n + 1) - (n * log2(n) if n else 0)) * 2**32) for n in range(WINDOW)]


def kinds_of(character: str) -> tuple[str, ...]:
    return ("digit",) if character.isdigit() else ("letter", "lower" if character.islower() else "upper") if character.isalpha() else ()


def random_parts(text: str, start: int, end: int, bits: float, needed: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Start and end of the parts covered by random windows, from left to right."""
    most = round(WINDOW * (log2(WINDOW) - bits) * 2**32)
    counts, kinds, total, found = Counter(), Counter(), 0, None
    for place in range(start, end):
        character = text[place]
        if place >= start + WINDOW:
            gone = text[place - WINDOW]
            counts[gone] -= 1
            total -= GROWTH[counts[gone]]
            kinds.subtract(kinds_of(gone))
        total += GROWTH[counts[character]]
        counts[character] += 1
        kinds.update(kinds_of(character))
        if place + 1 >= start + WINDOW and total <= most and all(kinds[kind] for kind in needed):
            first = place + 1 - WINDOW
            if found and first > found[1]:
                yield found
                found = None
            found = (found[0] if found else first, place + 1)
    if found:
        yield found


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for match in ASSIGN.finditer(text):
        if len(match[1]) >= 8:
            yield "assign", *match.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def outside(spans: Iterable[tuple[int, int]], others: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, in order, that overlap none of the others."""
    out, others = [], iter(sorted(others))
    other, reach = next(others, None), 0
    for start, end in sorted(spans):
        while other and other[0] < end:
            reach, other = max(reach, other[1]), next(others, None)
        if reach <= start:
            out.append((start, end))
    return out


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start, then kind."""
    spans = list(base_spans(text))
    parts = [part for pattern, bits, needed in CLASSES for match in pattern.finditer(text) for part in random_parts(text, *match.span(), bits, needed)]
    if parts:
        parts = outside(parts, [(start, end) for _, start, end in spans])
        parts = outside(parts, [match.span() for match in allowed.finditer(text)]) if parts else parts
        end = 0
        for part in parts:
            if part[0] >= end:  # both classes can find one string
                spans.append(("random", *part))
                end = part[1]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: Iterable[str] = ALLOWED, with_text: bool = True) -> DataFrame:
    """Secrets of each text: how many of each kind, where they are and, with_text, the text without them.

    assign is a value given to a name such as "password", access a cloud access key, hex a
    long hexadecimal number, random any other string with a random window. allowed: patterns
    of strings that aren't secrets; they only suppress the kind random.

    Positions are in code points, the end exclusive; spans are ordered by start, then kind.
    base_sha256 is a digest of the spans of BASE_KINDS. A null text counts as empty, and its
    redacted text is null. Every row has a result, repeated ids included.
    """
    patterns = list(allowed)

    def make():
        known = re.compile("|".join(f"(?:{pattern})" for pattern in patterns) or r"(?!)")

        def work(part: pa.RecordBatch) -> dict:
            texts = part["text"].to_pylist()
            every = [find_spans(text, known) if text else [] for text in texts]
            out = {"id": part["id"]} | {f"n_{kind}": np.array([sum(span[0] == kind for span in spans) for spans in every], np.int64) for kind in KINDS}
            base = [listed([span for span in spans if span[0] in BASE_KINDS]) for spans in every]
            out |= {"base_sha256": [sha256(spans.encode()).hexdigest() for spans in base], "spans": [listed(spans) for spans in every]}
            if with_text:
                out["redacted"] = pa.array([redact(text, spans) if spans else text for text, spans in zip(texts, every)], pa.string())
            return out

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'n_{name} long' for name in KINDS)}, base_sha256 string, spans string" + ", redacted string" * with_text
    return map_texts(docs, {"id": id_column, "text": text_column}, schema, make).withColumnRenamed("id", id_column)
