"""Texts inside Spark tasks: bounded slices, words as numbers, hashes of word runs.

A word is a run of characters other than ASCII white space. The words of a slice
are held as positions in its vocabulary, so that work on spellings is done once
for each distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about limit bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(sizes)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, columns: dict[str, str], schema: str, make: Callable[[], Callable]) -> DataFrame:
    """Apply a function to bounded slices of documents, without a shuffle.

    columns: name inside the function -> column of docs; one must be "text".
    make: called once in each task; gives the function from a record batch to a
    mapping of output columns.
    """

    def run(batches):
        work = make()
        for part in slices(batches):
            if found := work(part):
                yield pa.RecordBatch.from_pydict(found)

    return docs.select(*(F.col(f"`{column}`").alias(name) for name, column in columns.items())).mapInArrow(run, schema)


def map_rows(docs: DataFrame, text_column: str, make: Callable[[], Callable]) -> DataFrame:
    """Apply a function to bounded slices of whole rows, without a shuffle.

    make: called once in each task; gives the function from a record batch to the rows
    that stay, with the same columns. Each row is judged by itself, so ids may repeat.
    """

    def run(batches):
        work = make()
        for part in slices(batches, text_column):
            if len(kept := work(part)):
                yield kept

    return docs.mapInArrow(run, docs.schema)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, or one like it that no column has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


@dataclass
class Words:
    """Words of a list of texts, in order."""

    codes: np.ndarray  # position of each word in the vocabulary
    vocabulary: pa.Array
    texts: np.ndarray  # number of the text that each word is in
    starts: np.ndarray  # first word of each text, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of a value for each word."""
        return np.bincount(self.texts, values, len(self.starts) - 1)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none. lower: A-Z become a-z."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    vocabulary, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(vocabulary), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # white space at either end leaves an empty piece
        kept = full[codes]
        codes, owner = codes[kept], owner[kept]
    if lower and len(vocabulary):
        again = pc.ascii_lower(vocabulary).dictionary_encode()
        vocabulary, codes = again.dictionary, again.indices.to_numpy(zero_copy_only=False)[codes]
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int64)
    return Words(codes.astype(np.int64), vocabulary, owner, starts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def run_hashes(words: Words, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of size words inside one text, and the place of its first word."""
    count = len(words.codes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    each, out = hashes[words.codes], np.zeros(count, np.uint64)
    for step in range(size):
        out *= MIX
        out += each[step : step + count]
    places = np.flatnonzero(words.texts[:count] == words.texts[size - 1 :])
    return mix(out[places]), places


def shingles(words: Words, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of size words, in any order; a text with
    fewer words gives its whole sequence, one without words nothing."""
    values, places = run_hashes(words, size, hashes)
    parts = [(values, words.texts[places])]
    for count in range(1, size):
        owners = np.flatnonzero(words.counts == count)
        out = np.zeros(len(owners), np.uint64)
        for step in range(count):
            out = out * MIX + hashes[words.codes[words.starts[owners] + step]]
        parts.append((mix(out ^ np.uint64(count)), owners))
    return np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])


class WordMemory:
    """Remembers, as bytes, what was computed for a word; the first limit words are kept.

    compute: from a list of words to the bytes for each.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        places = [place for place, value in enumerate(found) if value is None]
        if places:
            new = [words[place] for place in places]
            for place, word, value in zip(places, new, self.compute(new)):
                found[place] = value
                if len(self.known) < self.limit:
                    self.known[word] = value
        return found


def join_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
