"""Benchmark passages found in documents by SimHash windows.

Every window of a document that is as long as a benchmark item can be compared with
it by a fingerprint of 256 bits. Items are indexed by 16 blocks of their
fingerprint: within RADIUS bits, one block at least differs in no more than
RADIUS // 16 = 3 bits, and the index lists each item under all such values of each
block. The weighted shingle similarity then decides. Windows that hold too few shingles of any item to reach it are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradepanel.llm.texts import Words, join_runs, map_rows, map_texts, mix, run_hashes, split_words, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: Shorter items occur by chance, and are found only word for word.
LEAST_WORDS = 8
BITS, BLOCKS, RADIUS = 256, 16, 60
#: Items that are held in memory at once; more are taken in turn.
ITEMS_AT_ONCE = 1000


def plain_words(texts: pa.Array) -> Words:
    """Words in lower case, of letters and digits only."""
    words = split_words(texts)
    bare = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "").dictionary_encode()
    codes = bare.indices.to_numpy(zero_copy_only=False)[words.codes] if len(words.codes) else words.codes
    kept = np.asarray(pc.greater(pc.binary_length(bare.dictionary), 0))[codes] if len(codes) else np.zeros(0, bool)
    owner = words.texts[kept]
    return Words(codes[kept].astype(np.int64), bare.dictionary, owner, np.searchsorted(owner, np.arange(len(texts) + 1)))


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingles, as 16 blocks of 16 bits; a repeated shingle weighs more."""
    bits = []
    for word in range(BITS // 64):
        hashes = mix(shingles ^ np.uint64(0xA0761D6478BD642F * (word + 1) % 2**64))
        bits += [(((hashes >> np.uint64(bit)) & np.uint64(1)).sum(1) * 2 > shingles.shape[1]) for bit in range(64)]
    return np.packbits(np.stack(bits, 1), axis=1).view(np.uint16).astype(np.int64)


def turned(most: int) -> np.ndarray:
    """All 16-bit numbers with up to most ones."""
    return np.array([sum(1 << bit for bit in bits) for count in range(most + 1) for bits in combinations(range(BITS // BLOCKS), count)])


def similarity(one: Counter, other: Counter) -> float:
    """Shared weight over all weight; a shingle weighs as often as it occurs."""
    shared = sum((one & other).values())
    return shared / (sum(one.values()) + sum(other.values()) - shared)


class ItemIndex:
    """Benchmark items: those of at least LEAST_WORDS words by length, shingle and
    fingerprint block, shorter ones by length and hash of all their words."""

    def __init__(self, texts: list[str | None]):
        words = plain_words(pa.array(texts, pa.string()))
        each, counts = word_hashes(words.vocabulary), words.counts
        self.short = {}
        for size in np.unique(counts[(counts > 0) & (counts < LEAST_WORDS)]).tolist():
            hashes, places = run_hashes(words, size, each)
            whole = counts[words.texts[places]] == size
            order = np.argsort(hashes[whole], kind="stable")
            self.short[size] = hashes[whole][order], words.texts[places][whole][order]
        hashes, places = run_hashes(words, WORDS, each)
        owner = words.texts[places]
        self.items = np.flatnonzero(counts >= LEAST_WORDS)
        self.shingles = {item: hashes[owner == item] for item in self.items.tolist()}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles.values()]))
        self.sizes = np.unique(counts[self.items])
        self.weights = {item: Counter(found.tolist()) for item, found in self.shingles.items()}
        self.lengths = counts
        self.prints = np.zeros((len(counts), BLOCKS), np.int64)
        for item, found in self.shingles.items():
            self.prints[item] = fingerprints(found[None, :])[0]
        self.first, self.owners = [], []  # for each block: where the items near each value begin, and those items
        near = turned(RADIUS // BLOCKS)
        for block in range(BLOCKS):
            values = (self.prints[self.items, block, None] ^ near).ravel()
            self.first.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << 16))]))
            self.owners.append(np.repeat(self.items, len(near))[np.argsort(values, kind="stable")].astype(np.int32))
        self.common = np.zeros(1 << 20, bool)  # a quick no for most shingles
        self.common[self.known >> np.uint64(44)] = True

    def near(self, prints: np.ndarray) -> np.ndarray:
        """Pairs of window and item whose fingerprints differ in at most RADIUS bits."""
        pairs = []
        for block, (first, owners) in enumerate(zip(self.first, self.owners)):
            start = first[prints[:, block]]
            sizes = first[prints[:, block] + 1] - start
            pairs.append(np.repeat(np.arange(len(prints)), sizes) * len(self.lengths) + owners[join_runs(start, sizes)])
        found = np.unique(np.concatenate(pairs))
        windows, items = np.divmod(found, len(self.lengths))
        distance = np.bitwise_count(prints[windows] ^ self.prints[items]).sum(1)
        return np.stack([windows, items], 1)[distance <= RADIUS]

    def search_short(self, words: Words, each: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text, short item, first word and similarity (1) of the first place of each item in each text."""
        for size, (known, owners) in self.short.items():
            hashes, places = run_hashes(words, size, each)
            start = np.searchsorted(known, hashes)
            sizes = np.searchsorted(known, hashes, "right") - start
            found, items = np.repeat(places, sizes), owners[join_runs(start, sizes)]
            _, first = np.unique(words.texts[found] * len(self.lengths) + items, return_index=True)
            texts = words.texts[found[first]]
            yield from zip(texts.tolist(), items[first].tolist(), (found[first] - words.starts[texts]).tolist(), [1.0] * len(first))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Text, item, first word and similarity of each matching window."""
        words = plain_words(texts)
        each = word_hashes(words.vocabulary)
        yield from self.search_short(words, each)
        if not len(self.items):
            return
        hashes, places = run_hashes(words, WORDS, each)
        owner = words.texts[places]
        known = np.flatnonzero(self.common[hashes >> np.uint64(44)])
        slots = np.minimum(np.searchsorted(self.known, hashes[known]), len(self.known) - 1)
        hits = np.zeros(len(hashes) + 1, np.int64)
        hits[known[self.known[slots] == hashes[known]] + 1] = 1
        hits = np.cumsum(hits)
        for size in self.sizes.tolist():
            width = size - WORDS + 1
            enough = np.flatnonzero(hits[width:] - hits[:-width] >= 2 * SIMILARITY / (1 + SIMILARITY) * width - 1e-9)
            starts = enough[owner[enough] == owner[enough + width - 1]] if len(enough) else enough
            for first in range(0, len(starts), 4096):
                part = starts[first : first + 4096]
                rows = hashes[part[:, None] + np.arange(width)]
                for window, item in self.near(fingerprints(rows)).tolist():
                    if self.lengths[item] == size and (alike := similarity(Counter(rows[window].tolist()), self.weights[item])) >= SIMILARITY:
                        text = owner[part[window]]
                        yield int(text), item, int(places[part[window]] - words.starts[text]), alike


def item_groups(benchmark: DataFrame, item_column: str, item_text: str) -> Iterator[tuple[list, list[str | None]]]:
    """Names and texts of the different items, ITEMS_AT_ONCE at a time."""
    rows = benchmark.select(item_column, item_text).distinct().toLocalIterator()
    while group := list(islice(rows, ITEMS_AT_ONCE)):
        yield [row[0] for row in group], [row[1] for row in group]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with its place and similarity.

    One row for each document and item: the most similar window, the first of equals.
    Words are compared without case and punctuation, by runs of WORDS words. Items with
    fewer than LEAST_WORDS words (see n_words) match only where all their words occur in
    order; that can be chance. Null and empty texts match nothing. The items are taken
    ITEMS_AT_ONCE at a time, each time against all documents.
    """
    id_kind, item_kind = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"id {id_kind}, item {item_kind}, similarity double, first_word long, n_words long"

    def leaks(names: list, texts: list[str | None]) -> DataFrame:
        def make():
            index = ItemIndex(texts)

            def work(part: pa.RecordBatch) -> dict | None:
                best = {}
                for text, item, first, alike in index.search(part["text"]):
                    best[text, item] = max(best.get((text, item), (0.0, 0)), (alike, -first))
                if best:
                    return {
                        "id": part["id"].take(pa.array([text for text, _ in best])), "item": [names[item] for _, item in best], "similarity": [alike for alike, _ in best.values()],
                        "first_word": [-first for _, first in best.values()], "n_words": [int(index.lengths[item]) for _, item in best],
                    }

            return work

        return map_texts(docs, {"id": id_column, "text": text_column}, schema, make)

    parts = [leaks(names, texts) for names, texts in item_groups(benchmark, item_column, item_text)]
    found = reduce(DataFrame.unionByName, parts or [leaks([], [])])
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item of at least least_words words.

    Shorter items can occur by chance; 1 drops documents for them too. Each row is
    judged by its own text in one pass, so of rows that repeat an id only those with a
    leak go, rows without an id are judged like others, and nothing is shuffled.
    """

    def without(docs: DataFrame, texts: list[str | None]) -> DataFrame:
        def make():
            index = ItemIndex(texts)

            def work(part: pa.RecordBatch) -> pa.RecordBatch:
                clean = np.ones(len(part), bool)
                clean[[text for text, item, _, _ in index.search(part[text_column]) if index.lengths[item] >= least_words]] = False
                return part.filter(pa.array(clean))

            return work

        return map_rows(docs, text_column, make)

    return reduce(without, (texts for _, texts in item_groups(benchmark, item_column, item_text)), docs)
