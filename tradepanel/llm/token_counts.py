"""Token counts of texts under a byte-level byte-pair tokenizer.

The tokenizer is compiled to a finite-state transducer (transducer.py). A text is
cut into chunks where the splitting pattern always starts afresh: before a space
that follows something other than white space. A chunk maps every state that it
can be entered in to the same end state, so its map is its token count alone, the
maps of a text compose by addition, and a running sum over chunks gives the count
of every text at once. Equal chunks are read once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradepanel.llm.texts import map_texts
from tradepanel.llm.transducer import TokenCounter

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
UNKNOWN = 255


def byte_alphabet() -> list[str]:
    """The character that byte-level tokenizers write for each byte: itself where
    it is visible, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte) if byte in visible else chr(256 + hidden.index(byte)) for byte in range(256)]


class TextTokenCounter:
    """Token counts of texts, equal to those of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if any(part.isspace() for token in self.special for part in token):
            raise ValueError("special tokens with white space are not supported")
        model = self.tokenizer.model
        self.words = TokenCounter(lambda text: [token.value for token in model.tokenize(text)], self.tokenizer.get_vocab(with_added_tokens=False), byte_alphabet())
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.kinds[0x20] = SPACE

    def _kind(self, character: str) -> int:
        """The class of a character, found by what the tokenizer joins it to."""
        joined = (kind for kind, left in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(left + character)) == 1)
        return next(joined, BLANK)

    def count_chunks(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk; nothing crosses from one to the next."""
        joined = "".join(chunks)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(len(chunks), np.int64)
        for point in np.unique(points[self.kinds[points] == UNKNOWN]).tolist():
            self.kinds[point] = self._kind(chr(point))
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        owner = np.repeat(np.arange(len(chunks)), lengths)
        starts = np.flatnonzero(self._starts(points, owner))
        offsets = np.concatenate([[0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), dtype=np.int64)])
        edges = np.append(offsets[starts], offsets[-1])
        counts = self.words.count(np.frombuffer(joined.encode(), np.uint8), edges[:-1], np.diff(edges))
        totals = np.bincount(owner[starts], counts, len(chunks)).astype(np.int64)
        for number, chunk in enumerate(chunks):
            if any(token in chunk for token in self.special):
                totals[number] = len(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return totals

    def _starts(self, points: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Where the splitting pattern begins a piece: at each run of letters, of
        numbers, of other marks and of white space; the last white space before
        such a run stands apart, and joins the run if it is a space; an apostrophe
        that begins a piece takes an English ending (s t m d re ve ll) with it."""
        kinds = self.kinds[points]
        same = np.concatenate([[False], owner[1:] == owner[:-1]])
        before = np.concatenate([[UNKNOWN], kinds[:-1]])
        starts = ~same | (np.minimum(kinds, SPACE) != np.minimum(before, SPACE))
        after_white = np.flatnonzero(starts & same & (kinds < SPACE) & (before >= SPACE) & (before != UNKNOWN))
        starts[after_white - 1] = True
        starts[after_white] = before[after_white] != SPACE
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            size = len(ending)
            quotes = np.flatnonzero((points == 0x27) & starts)
            quotes = quotes[quotes + size < len(points)]
            quotes = quotes[owner[quotes + size] == owner[quotes]]
            for step, letter in enumerate(ending, 1):
                quotes = quotes[points[quotes + step] == ord(letter)]
            starts[quotes + 1] = False
            after = quotes[quotes + size + 1 < len(points)] + size + 1
            starts[after] = True
        return starts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = lists.flatten().dictionary_encode()
        spellings, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(texts)), sizes)
        first = np.zeros(len(codes), bool)
        first[np.cumsum(sizes) - sizes] = True
        loose = np.fromiter((not word or word[-1].isspace() for word in spellings), bool, len(spellings))[codes]
        joins = np.concatenate([[False], loose[:-1]]) & ~first  # no fresh start at this space
        heads = np.flatnonzero(~joins)
        spans = np.diff(np.append(heads, len(codes)))
        numbers, chunks = codes[heads] * 2 + first[heads], {}
        for place in np.flatnonzero(spans > 1).tolist():
            start = heads[place]
            chunk = " " * (not first[start]) + " ".join(spellings[code] for code in codes[start : start + spans[place]].tolist())
            numbers[place] = chunks.setdefault(chunk, 2 * len(spellings) + len(chunks))
        used = np.flatnonzero(np.bincount(numbers, minlength=1))
        extra = list(chunks)
        plain = [number for number in used.tolist() if number < 2 * len(spellings)]
        counts = np.zeros(2 * len(spellings) + len(extra), np.int64)
        counts[used] = self.count_chunks([" " * (not number % 2) + spellings[number // 2] for number in plain] + extra)
        return np.bincount(owner[heads], counts[numbers], len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def counter(path: str) -> TextTokenCounter:
    """One counter for all tasks of a worker process, so that its states are kept."""
    return TextTokenCounter(path)


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", limit: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has over limit tokens.

    Null text counts as empty. Special tokens written out in a text count as one
    token, as in the library. tokenizer: path of a byte-level byte-pair
    tokenizer's JSON file, else byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """

    def make():
        counts = counter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

        def work(part: pa.RecordBatch) -> dict:
            tokens = counts.count(part["text"])
            return {"id": part["id"], "n_bytes": pc.fill_null(pc.binary_length(part["text"]), 0).cast("int64"), "n_tokens": tokens, "over_limit": tokens > limit}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, {"id": id_column, "text": text_column}, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean", make).withColumnRenamed("id", id_column)
