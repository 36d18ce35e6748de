"""Corpus operators against brute force, round trips and the tokenizer library."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from tradepanel.llm import bin_completion, chat_format, decontamination, language_id, language_model, near_duplicates, packing, personal_data, quality, token_counts, url_rules

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def by_id(frame, column="doc_id"):
    return {row[column]: row for row in frame.collect()}


def sentence(rng, count, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(count))


# -- tokens

@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZ é1٣ '\n\t!s日🙂\xa0\x1c") | st.characters(codec="utf-8"), max_size=40))
def test_token_counts_equal_the_library(text):
    counter = token_counts.counter(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    text += " it's<|endoftext|>  we'll"
    assert counter.count(pa.array([text])).tolist() == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids)]


def test_a_full_transducer_starts_anew():
    counter = token_counts.TextTokenCounter(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    counter.words.max_states = 50
    texts = [sentence(random.Random(seed), 50) for seed in range(20)]
    for text in texts:
        assert counter.count(pa.array([text]))[0] == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_odd_texts(documents):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    found = by_id(token_counts.count_tokens(documents(ODD)))
    for number, text in enumerate(ODD):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[number])[1:] == (len((text or "").encode()), count, count > 1024)


# -- packing

@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 6), max_size=8))
def test_bins_hold_every_item_once(counts):
    patterns = bin_completion.pack(counts, 20)
    packed = Counter()
    for sizes, copies in patterns:
        assert sum(sizes) <= 20
        packed.update({size: copies * times for size, times in Counter(sizes).items()})
    assert packed == Counter(counts)


def fewest_bins(sizes, capacity):
    """By trying every place of every item."""
    best = len(sizes)

    def place(number, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if number == len(sizes):
            best = len(rooms)
            return
        for room in {room for room in rooms if room >= sizes[number]}:
            left = list(rooms)
            left[left.index(room)] -= sizes[number]
            place(number + 1, left)
        place(number + 1, [*rooms, capacity - sizes[number]])

    place(0, [])
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=10), st.sampled_from([1, 12]))
@example([12, 9, 9, 9, 6, 5, 4, 3, 2], 12)
def test_no_packing_has_fewer_bins(sizes, reopened):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bin_completion, "REOPENED", reopened)
        patterns = bin_completion.pack(Counter(sizes), 20)
    assert sum(copies for _, copies in patterns) == fewest_bins(sorted(sizes, reverse=True), 20)


def test_search_beats_the_first_packing():
    assert sum(copies for _, copies in bin_completion.pack({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 20)) == 2


def test_packed_documents_round_trip(documents):
    docs = [*ODD, *(sentence(random.Random(seed), 30 * seed) for seed in range(12))]
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rows = packing.pack_documents(documents(docs), 512).collect()
    sequences = {}
    for row in rows:
        tokens = np.array([*library.encode(docs[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")[row.start : row.start + row.length]
        assert len(tokens) == row.length and zlib.crc32(tokens.tobytes()) == row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == [sum(length for _, length in sorted(places)[:rank]) for rank in range(len(places))]
        assert sum(length for _, length in places) <= 512
    total = sum(row.length for row in rows)
    assert total == sum(len(library.encode(text or "", add_special_tokens=False).ids) + 1 for text in docs)
    assert len(sequences) == -(-total // 512)


# -- near duplicates

def brute_components(texts, size):
    lower = lambda text: re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(text)) for text in texts]
    sets = [{tuple(line[place : place + size]) for place in range(max(len(line) - size + 1, 1))} if line else set() for line in words]
    label = list(range(len(texts)))
    for one in range(len(texts)):
        for other in range(one):
            shared = len(sets[one] & sets[other])
            if shared and 100 * shared >= 80 * len(sets[one] | sets[other]):
                low, high = sorted((label[one], label[other]))
                label = [low if value == high else value for value in label]
    return label, [len(found) for found in sets]


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("block", [400, 7])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, size, block):
    """Also with families that are cut into many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(2), [*ODD]
    for _ in range(6):
        base = sentence(rng, 120).split()
        for _ in range(12):
            copy = list(base)
            for place in rng.sample(range(120), rng.randint(0, 8)):
                copy[place] = "Other"
            texts.append(" ".join(copy))
    label, sizes = brute_components(texts, size)
    found = by_id(near_duplicates.find_near_duplicates(documents(texts), size))
    assert [(found[number].component_id, found[number].n_shingles) for number in range(len(texts))] == list(zip(label, sizes))
    assert near_duplicates.drop_near_duplicates(documents(texts), size).count() == len(set(label))


def template_pages(rng, count):
    """Pages of one template: 80 words of each are its own, so no two reach 80 percent; the last two are copies."""
    template = sentence(rng, 400)
    pages = [template + "".join(f" own{number}x{place}" for place in range(80)) for number in range(count - 2)]
    return [*pages, pages[0] + " end", pages[1] + " end"]


def test_template_pages_do_not_visit_every_block(documents, monkeypatch):
    """Four times the pages send about four times the copies of texts, and copies in other blocks are found."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    sent, visit = [], near_duplicates.visit_blocks

    def counted(members, size, share):
        sent[-1] += members.where("visitor").count()
        return visit(members, size, share)

    monkeypatch.setattr(near_duplicates, "visit_blocks", counted)
    for count in (100, 400):
        sent.append(0)
        found = by_id(near_duplicates.find_near_duplicates(documents(template_pages(random.Random(1), count))))
        assert {number: row.component_id for number, row in found.items() if not row.kept} == {count - 2: 0, count - 1: 1}
    assert sent[1] <= 4 * max(sent[0], 10)


def test_many_short_texts_in_one_partition(documents):
    """Each text has three runs of words that no other has; the last is a copy of the first."""
    texts = [" ".join(f"w{number}x{place}" for place in range(7)) for number in range(9_999)]
    found = by_id(near_duplicates.find_near_duplicates(documents([*texts, texts[0]]).coalesce(1)))
    assert {row.n_shingles for row in found.values()} == {3}
    assert [number for number, row in found.items() if not row.kept] == [9_999] and found[9_999].component_id == 0


def test_rows_that_repeat_an_id(documents):
    """A repeated row stays once; of two texts under one id only the copy goes."""
    one, two, three = (sentence(random.Random(seed), 40) for seed in range(3))
    rows = [(0, one), (0, one), (1, two), (1, one), (2, three), (2, three + " more"), (3, ""), (3, ""), (3, None), (4, ""), (None, one), (None, one)]
    docs = documents([text for _, text in rows])
    ids = F.element_at(F.array(*(F.lit(number).cast("long") for number, _ in rows)), (F.col("doc_id") + 1).cast("int"))
    docs = docs.withColumn("doc_id", ids).withColumn("source", F.lit("x"))
    stay = Counter([(0, one), (1, two), (3, ""), (3, None), (4, ""), (None, one), (None, one)])
    left = Counter((row.doc_id, row.text) for row in near_duplicates.drop_near_duplicates(docs).collect())
    assert left - stay in (Counter([(2, three)]), Counter([(2, three + " more")])) and not stay - left
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert len(found) == len(rows) and Counter(row.doc_id for row in found if row.kept) == Counter(number for number, _ in left.elements())
    assert {row.component_id for row in found if row.doc_id == 1} == {0, 1}
    clashing = docs.withColumnsRenamed({"source": "extra_id", "lang": "Extra_Hash", "n_tokens": "one_stays"})
    assert near_duplicates.drop_near_duplicates(clashing).count() == sum(left.values())


# -- decontamination

def test_benchmark_passages_are_found_and_nothing_else(spark, documents):
    rng = random.Random(4)
    items = [sentence(rng, count) for count in (12, 25, 40, 60)] + [None, "", "too short", ]
    changed = items[3].split()
    changed[30] = "changed"
    texts = [*ODD, *(f"{sentence(rng, 40)} {item.upper()}! {sentence(rng, 40)}" for item in items[:4]), " ".join(changed), sentence(rng, 500)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert sorted(found) == [(10, 0), (11, 1), (12, 2), (13, 3), (14, 3)]
    assert found[10, 0].first_word == 40 and found[10, 0].similarity == 1.0
    assert found[14, 3].similarity == 51 / 61
    assert decontamination.drop_leaks(documents(texts), benchmark).count() == len(texts) - 5


def test_short_items_are_found_word_for_word(spark, documents):
    """They are told apart by their number of words, and drop no document."""
    benchmark = spark.createDataFrame([(0, "Who wrote Faust?"), (1, "who wrote faust"), (2, "Why?"), (3, "Who wrote it, and when was that?"), (4, "")], "item_id long, text string")
    docs = documents([*ODD, "Quiz: who wrote Faust? Who wrote Faust!", "Who wrote", "wrote Faust. Why who", "who wrote it and when was that"])
    found = sorted((row.doc_id, row.item_id, row.first_word, row.n_words, row.similarity) for row in decontamination.find_leaks(docs, benchmark).collect())
    assert found == [(10, 0, 1, 3, 1.0), (10, 1, 1, 3, 1.0), (12, 2, 2, 1, 1.0), (13, 3, 0, 7, 1.0)]
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count()
    assert decontamination.drop_leaks(docs, benchmark, least_words=7).count() == docs.count() - 1


def test_only_the_row_with_the_leak_goes(spark, documents, monkeypatch):
    """Under a repeated id, without an id, with columns of any name, and with items taken in turn."""
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    one, two, three = (sentence(random.Random(seed), 30) for seed in range(3))
    benchmark = spark.createDataFrame([(1, one), (2, two), (3, None)], "item_id long, text string")
    docs = documents([one, two, three, None]).withColumn("leaked", F.lit("x")).withColumn("index", F.lit(1))
    for key in (F.lit(7).cast("long"), F.lit(None).cast("long")):
        found = decontamination.drop_leaks(docs.withColumn("doc_id", key), benchmark)
        assert found.columns == docs.columns and {row.text for row in found.collect()} == {three, None}
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == 4


def test_block_index_finds_every_print_within_the_radius():
    rng = np.random.default_rng(1)
    index = decontamination.ItemIndex([sentence(random.Random(seed), 30) for seed in range(30)])
    prints = index.prints[rng.integers(0, 30, 400)].copy()
    for row in prints:
        for bit in rng.choice(256, rng.integers(0, 75), replace=False):
            row[bit // 16] ^= 1 << int(bit % 16)
    distance = np.bitwise_count(prints[:, None] ^ index.prints[None]).sum(2)
    assert sorted(map(tuple, index.near(prints).tolist())) == sorted(zip(*(part.tolist() for part in np.nonzero(distance <= decontamination.RADIUS))))


# -- language

def test_word_scores_sum_over_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    chances = np.random.default_rng(0).random((len(pieces), 2)) / 4
    table, lookup = language_id.PieceTable(pieces), dict(zip(pieces, chances))

    def total(text):
        if not text:
            return np.ones(2)
        return total(text[1:]) * language_id.UNKNOWN + sum((lookup[text[:end]] * total(text[end:]) for end in range(1, len(text) + 1) if text[:end] in lookup), np.zeros(2))

    words = ["ab", "abba", "c", "", "bab", "aaaa"]
    assert np.allclose(language_id.word_scores(words, table, chances), np.log([total("▁" + word) for word in words]))


def test_language_of_held_out_texts(documents):
    rng = random.Random(5)
    tongues = {"en": "the house is on a hill and we like this".split(), "de": "das haus ist auf dem berg und wir mögen es".split()}
    docs = documents([*ODD, "123 !"], None)
    for tongue, words in tongues.items():
        docs = docs.union(documents([sentence(rng, 12, words) for _ in range(20)], tongue).withColumn("doc_id", F.col("doc_id") + (100 if tongue == "en" else 200)))
    found = by_id(language_id.identify_languages(docs, F.col("doc_id") % 2 == 0))
    assert all(row.lang_pred == ("en" if number < 200 else "de") and 0.5 < row.score <= 1 for number, row in found.items() if number >= 100)
    assert [found[number].lang_pred for number in (0, 1, 2, 9, 10)] == ["und"] * 5
    assert {row.lang_pred for row in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_missing_languages_are_filled_in(documents):
    """Rows without a letter go; one of two texts under an id may stay."""
    english, german = documents(["the house is on a hill", "123 !", None], "en"), documents(["das haus ist auf dem berg"], "de")
    docs = english.union(german).union(documents(["is the hill on", "auf dem haus", "456"], None)).withColumn("text_", F.lit(1))
    found = language_id.label_documents(docs)
    assert found.schema == docs.schema
    assert sorted((row.doc_id, row.text, row.lang) for row in found.collect()) == [(0, "das haus ist auf dem berg", "de"), (0, "is the hill on", "en"), (0, "the house is on a hill", "en"), (1, "auf dem haus", "de")]
    assert [row.lang for row in language_id.label_documents(documents(["a", "1"], None)).collect()] == [None]
    assert language_id.label_documents(docs.limit(0)).count() == 0


# -- language model

def test_probabilities_sum_to_one_and_known_text_scores_higher(documents):
    docs = documents([*ODD, *(sentence(random.Random(seed), 60) for seed in range(30))])
    model = language_model.train(docs)
    context = (language_model.BEFORE << 15 | language_model.BEFORE) << 15
    assert abs(10 ** model.log10(context | np.arange(language_model.END)[1:]).astype(float)).sum() < 1 + 1e-6
    found = by_id(language_model.score_texts(docs, F.col("doc_id") < 30))
    assert found[0].n_tokens == found[1].n_tokens == 1 and found[0].score == found[1].score < 0
    assert all(found[number].score > found[number].base_score for number in range(10, 30))
    assert by_id(language_model.score_texts(docs.limit(3), F.lit(False)))[0].train_tokens == 0


# -- personal data

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    digits = lambda value: re.sub("[^0-9]", "", value)
    good = {
        "email": lambda value: True,
        "ip": lambda value: all(int(part) < 256 for part in value.split(".")),
        "card": lambda value: 12 <= len(digits(value)) <= 19 and personal_data.luhn(digits(value)),
        "phone": lambda value: 9 <= len(digits(value)) <= 15,
    }
    return {(kind, found.start(), found.end()) for kind, pattern in BASE.items() for found in re.finditer(pattern, text) if good[kind](found[0])}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"ab@.-+_ 012(é", "4539 1488 0343 6467", "10.0.0.1", "+1 (555) 010-9999"]), max_size=25).map("".join))
def test_anchors_find_what_the_patterns_find(text):
    found = {span for span in personal_data.find_spans(text, personal_data.anchors()) if span[0] in personal_data.BASE_KINDS}
    assert found == base_spans(text)


def test_redaction_keeps_rows_and_columns(documents):
    """The address, number and password are made up for the test."""
    docs = documents([*ODD, "Mail jo@mail.example.org or +1 (555) 010-9999, password=hunter2hunter2."])
    clean = personal_data.redact_documents(docs)
    assert clean.schema.names == docs.schema.names and clean.count() == docs.count()
    row = by_id(clean)[10]
    assert row.text == "Mail [EMAIL] or [PHONE], password=[ACCOUNT]." and row.n_chars == len(row.text)
    assert by_id(clean)[0].text is None


# -- URLs

def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("a.b", "/", "block"), ("a-c.b", "/", "allow"), (None, "/", "block")]
    urls = [None, "", "x", "http://www.EXAMPLE.com/en/1?q#f", "http://m.example.com/en/", "http://example.com/de", "http://notexample.com/en/", "http://com/", "http://x.a.b/", "http://a-c.b/", "http://aa.b/", "://?", "http://example.com"]
    urls = urls * 3
    found = by_id(url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1)), spark.createDataFrame(rules, "host string, path string, verdict string")), "page_id")
    for number, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [(len(rule[0] + rule[1]), rule) for rule in rules if rule[0] and f".{host.lower()}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        best = max(fits)[1] if fits else (None, None, "allow")
        assert tuple(found[number])[1:] == (host.lower(), path, best[0] and best[0] + best[1], best[2])


# -- chat

@given(st.text(st.sampled_from("\\#</turn>:\n a"), max_size=30), st.text(st.sampled_from("\\#</turn>:\n a"), max_size=10))
def test_template_round_trip(text, role):
    formatted, start, end = chat_format.render(role, text)
    assert chat_format.parse(formatted * 2) == [(role, text)] * 2
    assert chat_format.unescape(formatted[start:end]) == text


def test_events_are_folded_in_order(spark):
    """The turns are made up for the test."""
    events = [
        (1, 0, 0, "message", "user", "Hi"), (1, 1, 3, "delta", None, " there"), (1, 1, 2, "delta", "assistant", "Hello"), (1, 2, 4, "message", "user", None),
        (1, 3, 5, "delta", "assistant", "wrong"), (1, 3, 6, "regenerate", None, None), (1, 3, 7, "delta", None, "right"), (1, 0, 8, "edit", None, "Hey"), (2, 0, 0, "message", None, "x"),
    ]
    frame = spark.createDataFrame(events, "conversation long, message long, sequence long, kind string, role string, text string")
    rows = sorted(chat_format.format_conversations(frame).collect())
    assert [chat_format.parse(row.formatted)[0] for row in rows] == [("user", "Hey"), ("assistant", "Hello there"), ("user", ""), ("assistant", "right"), ("", "x")]
    assert [row.loss_start is not None for row in rows] == [False, True, False, True, False]


# -- quality

def test_quality_counts_equal_brute_force(documents):
    rng = random.Random(7)
    good = "\n".join(sentence(rng, 15) + "." for _ in range(4))
    texts = [*ODD, good, good + "\nHome | About | Shop | Cart\nCookie settings", "\n".join(["Buy | now | here | today"] * 2 + [sentence(rng, 5)] + [f"a{n} | b{n} | c{n}" for n in range(9)]), good + "\n" + good]
    found = by_id(quality.judge_quality(documents(texts)))
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, repeated = Counter(tuple(words[place : place + 8]) for place in range(len(words) - 7)), set()
        for place in range(len(words) - 7):
            if runs[tuple(words[place : place + 8])] > 1:
                repeated.update(range(place, place + 8))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[number]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    assert found[10].kept and found[11].kept and found[11].clean_text == good
    assert not found[12].kept and found[13].base_failed


def test_a_long_paragraph_is_no_notice(documents):
    rng = random.Random(8)
    texts = [f"{start} {sentence(rng, 60)}." for start in ("Cookie", "Copyright", "Subscribe", "Sign in")]
    found = by_id(quality.judge_quality(documents(texts)))
    assert [(row.kept, row.clean_text) for _, row in sorted(found.items())] == [(True, text) for text in texts]


def test_lists_figures_and_acronyms_are_clean(documents):
    lines = ["# Introduction", "* 2 cups flour", "Revenue rose 5% & costs fell $3", "NATO, WHO, IMF", "## R&D at AT&T", "**Note:** it is *very* hot"]
    bullets = "\n".join(f"* {number} cups of {word} flour" for number, word in enumerate("rye oat rice corn wheat bean nut pea lentil barley spelt millet".split(), 2))
    figures = "\n".join(f"In {1990 + number} sales rose {number}% to ${number * 7} & more" for number in range(1, 11))
    found = by_id(quality.judge_quality(documents([*lines, bullets, figures])))
    assert [found[number].n_failed_lines for number in range(8)] == [0] * 8
    assert found[6].kept and found[7].kept


def test_navigation_shouting_and_teasers_are_removed(documents):
    lines = ["Home | About | Shop | Cart", "BUY CHEAP TICKETS TODAY ONLINE", "win !!! now!! win!!", "<div> <a href=x> </a>", "%%% $$$ sale ###", "The minister said on Monday that ..."]
    found = by_id(quality.judge_quality(documents(lines)))
    assert [found[number].n_failed_lines for number in range(6)] == [1] * 6


# -- empty tables

def test_empty_tables(spark, documents):
    none = documents(ODD).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        token_counts.count_tokens(none), packing.pack_documents(none), near_duplicates.find_near_duplicates(none), language_id.identify_languages(none, F.lit(True)),
        language_model.score_texts(none, F.lit(True)), personal_data.find_personal_data(none), quality.judge_quality(none), decontamination.find_leaks(documents(ODD), benchmark), decontamination.find_leaks(none, benchmark),
    ):
        assert found.count() == 0


def test_main_components_that_only_other_texts_join(spark):
    """Two blocks, each a chain of texts; only the ends of the chains are alike."""
    line = [f"w{number}" for number in range(160)]
    chain = [" ".join(line[8 * step : 8 * step + 80]) for step in range(10)]
    rows = [(number, text, 0, number // 5) for number, text in enumerate(chain)]
    members = spark.createDataFrame(rows, "id long, text string, family long, block long")
    frequent = near_duplicates.frequent_values(members.where("block = 0"), 1)
    frequent = members.select("family", "block").distinct().join(frequent, "family", "left")
    linked = near_duplicates.link_blocks(members, frequent, 1, 80)
    assert linked.select("head").distinct().count() == 2
    joined = near_duplicates.join_blocks(linked, members.select("id", "text"), 1, 80)
    assert joined.count() == 2 and joined.select("component").distinct().count() == 1
