"""Personal data found by anchors that are expanded to whole values.

One Aho-Corasick pass finds the anchors: at-signs, digits, plus signs before a
digit, schemes and the words that introduce an identifier. A small parser for each
kind then reads left and right from the anchor and checks the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.texts import map_texts

#: The order of kinds that start at the same place.
KINDS = ("email", "ip", "card", "phone", "account")
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DIGIT_RUN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words that introduce an account, a login or a secret.
CUES = ("account", "iban", "passport", "ssn", "password", "passwd", "secret", "token", "api_key", "apikey", "login")
CUE_VALUE = re.compile(r"""["']?\s{0,2}(?:[:=#]|no\.?|number)\s{0,2}["']?([A-Za-z0-9+/_.-]{5,}[A-Za-z0-9+/_-])""")
KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("phone", 2))
    for text, kind in [("@", "email"), ("://", "login"), ("AKIA", "key")] + [(form, "cue") for cue in CUES for form in (cue, cue.capitalize(), cue.upper())]:
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = [2 * int(digit) for digit in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def addresses(text: str, start: int) -> tuple[int, list[tuple[str, int, int]]]:
    """End of the numbers joined by dots at start, and the addresses among them."""
    run = DIGIT_RUN.match(text, start)
    parts, place, found = run[0].split("."), start, []
    for first in range(0, len(parts) - 3, 4):
        group = parts[first : first + 4]
        end = place + sum(map(len, group)) + 3
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in group):
            found.append(("ip", place, end))
        place = end + 1
    return run.end(), found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each value, by kind from left to right."""
    done = dict.fromkeys((*KINDS, "digit"), 0)  # where the last value of a kind ended
    for last, (anchor, length) in automaton.iter(text):
        start = last + 1 - length
        if anchor == "digit":
            if start >= done["digit"]:
                done["digit"], found = addresses(text, start)
                yield from found
            if start >= done["card"]:
                run = CARD_RUN.match(text, start)
                done["card"] = run.end() if run else last + 1
                if run and 12 <= len(digits := run[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                    yield "card", start, run.end()
        elif anchor == "phone":
            run = PHONE.match(text, start) if start >= done["phone"] else None
            if run:
                done["phone"] = run.end()
                if 9 <= sum(map(str.isdigit, run[0])) <= 15:
                    yield "phone", start, run.end()
        elif anchor == "email":
            left, domain = start, DOMAIN.match(text, last + 1)
            while domain and left > done["email"] and text[left - 1] in LOCAL:
                left -= 1
            if left < start:
                done["email"] = domain.end()
                yield "email", left, domain.end()
        else:
            pattern, group = {"cue": (CUE_VALUE, 1), "key": (KEY, 0), "login": (LOGIN, 0)}[anchor]
            run = pattern.match(text, start if anchor == "key" else last + 1)
            if run and run.start(group) >= done["account"] and (anchor != "cue" or any(map(str.isdigit, run[1]))):
                done["account"] = run.end(group)
                yield "account", run.start(group), run.end(group)


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put the kind in brackets in place of each value; overlapping values become one."""
    parts, place = [], 0
    for kind, start, end in spans:
        if start >= place:
            parts += [text[place:start], f"[{kind.upper()}]"]
        place = max(place, end)
    return "".join([*parts, text[place:]])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Values of each text: how many of each kind, where they are and, with_text, the text without them.

    Positions are in code points, the end exclusive; spans are ordered by start,
    then kind. base_sha256 is a digest of the spans of BASE_KINDS. A null text counts
    as empty, and its redacted text is null.
    """

    def make():
        automaton, rank = anchors(), {kind: place for place, kind in enumerate(KINDS)}

        def work(part: pa.RecordBatch) -> dict:
            texts = part["text"].to_pylist()
            every = [sorted(find_spans(text, automaton), key=lambda span: (span[1], rank[span[0]])) if text else [] for text in texts]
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


def redact_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The same rows and columns with personal data taken out of the texts.

    length_column, if there is one, follows the new text. All columns travel with
    the text through one pass, so nothing is joined or shuffled.
    """
    names = docs.columns
    kept = docs.select(F.col(f"`{text_column}`").alias("text"), F.struct(*(F.col(f"`{name}`") for name in names if name != text_column)).alias("rest"))

    def make():
        automaton = anchors()

        def work(part: pa.RecordBatch) -> dict:
            texts = part["text"].to_pylist()
            every = (sorted(find_spans(text, automaton), key=lambda span: span[1]) if text else [] for text in texts)
            return {"text": pa.array([redact(text, spans) if spans else text for text, spans in zip(texts, every)], pa.string()), "rest": part["rest"]}

        return work

    rest = kept.schema["rest"].dataType.simpleString()
    clean = map_texts(kept, {"text": "text", "rest": "rest"}, f"text string, rest {rest}", make)
    column = lambda name: F.col("text") if name == text_column else F.when(F.col("text").isNull(), F.col(f"rest.`{name}`")).otherwise(F.length("text").cast(docs.schema[name].dataType)) if name == length_column else F.col(f"rest.`{name}`")
    return clean.select(*(column(name).alias(name) for name in names))
