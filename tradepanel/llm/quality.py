"""Quality rules that clean a text line by line and then judge what is left."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradepanel.llm.texts import Words, map_texts, run_hashes, split_words, word_hashes

SYMBOLS = r"[#*$%&|<>]"
#: Words whose symbols belong there: one in a word or number (R&D, $3, 5%, a bullet), a
#: heading mark, emphasis. Bars and angle brackets separate or mark up, so they always count.
ORDINARY = r"^([^#*$%&|<>]*[#*$%&][^#*$%&|<>]*|#{2,6}|\*{1,2}[^#*$%&|<>]+\*{1,2}[.,:;!?]*)$"
#: A teaser breaks off and leaves the rest to another page.
UNFINISHED = r"(\.\.\.|…|\[…\]|\[\.\.\.\])\s*$"
#: How boilerplate lines begin: licences, notices, cookie banners and page furniture.
BOILERPLATE = r"(?i)^\s*(licensed under|copyright|\(c\) |©|all rights reserved|terms of (use|service)|privacy policy|cookie|we use cookies|javascript is|click here|read more|share (this|on)|sign (in|up)|log ?in|subscribe|home$|menu$|next$|previous$)"
#: A longer line is running text, however it begins.
MOST_NOTICE_WORDS = 25
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.30
MOST_SYMBOLS = 0.05
MOST_SHOUTED = 0.5
#: Shorter words in capitals are acronyms.
LEAST_SHOUT = 5
MOST_STUTTERED = 0.5
MOST_REMOVED = 0.5


def failed_lines(lines: pa.Array, words: Words) -> np.ndarray:
    """Lines to remove: markup and navigation (many symbols for their letters, those of
    ORDINARY words aside), shouting (long words in capitals or repeated exclamation marks),
    stuttering (words equal to the one before), and of at most MOST_NOTICE_WORDS words
    boilerplate and lines that break off."""
    vocabulary = words.vocabulary
    count = lambda values: words.sums(np.asarray(values, np.float64)[words.codes])
    chars = count(pc.utf8_length(vocabulary))
    symbols = count(np.where(pc.match_substring_regex(vocabulary, ORDINARY), 0, pc.count_substring_regex(vocabulary, SYMBOLS)))
    loud = pc.or_(pc.match_substring(vocabulary, "!!"), pc.and_(pc.utf8_is_upper(vocabulary), pc.greater_equal(pc.utf8_length(vocabulary), LEAST_SHOUT)))
    shouted = count(loud)
    again = (words.codes[1:] == words.codes[:-1]) & (words.texts[1:] == words.texts[:-1])
    stuttered = np.bincount(words.texts[1:], again, len(lines)) if len(again) else np.zeros(len(lines))
    noise = (symbols > MOST_SYMBOLS * chars) | ((words.counts >= 3) & ((shouted > MOST_SHOUTED * words.counts) | (stuttered > MOST_STUTTERED * words.counts)))
    notice = np.asarray(pc.or_(pc.match_substring_regex(lines, BOILERPLATE), pc.match_substring_regex(lines, UNFINISHED))) & (words.counts <= MOST_NOTICE_WORDS)
    return (noise | notice) & (words.counts > 0)


def repeated_words(words: Words) -> np.ndarray:
    """For each word, whether it lies in a run of WINDOW words found twice or more in its text."""
    values, places = run_hashes(words, WINDOW, word_hashes(words.vocabulary))
    values ^= words.texts[places].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(words.codes) + 1, np.int64)
    if len(twice):
        slot = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
        found = places[twice[slot] == values]
        np.add.at(edges, found, 1)
        np.add.at(edges, found + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Counts, verdict and, with_text, the text without its failed lines.

    Lines are judged first; a document is kept if it passes the base rules
    (LEAST_WORDS words, at most MOST_REPEATED of them in repeated runs) and its
    failed lines hold at most MOST_REMOVED of its characters. A null or empty text
    has no words and fails.
    """

    def work(part: pa.RecordBatch) -> dict:
        texts = pc.fill_null(part["text"], "")
        split = pc.split_pattern(texts, "\n")
        lines, total = split.flatten(), len(texts)
        line_owner = np.repeat(np.arange(total), np.asarray(pc.list_value_length(split)))
        by_line = split_words(lines)
        owner = line_owner[by_line.texts]
        words = Words(by_line.codes, by_line.vocabulary, owner, np.searchsorted(owner, np.arange(total + 1)))

        chars = np.asarray(pc.utf8_length(words.vocabulary), np.int64)[words.codes]
        symbols = np.asarray(pc.count_substring_regex(words.vocabulary, SYMBOLS), np.int64)[words.codes]
        coded = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        full = np.flatnonzero(by_line.counts > 0)
        keys = np.sort(line_owner[full] * np.int64(len(lines) + 1) + coded[full])
        again = keys[1:][keys[1:] == keys[:-1]] // (len(lines) + 1)

        failed = failed_lines(lines, by_line)
        counts, word_chars = words.counts, words.sums(chars)
        repeats = words.sums(repeated_words(words))
        removed = words.sums(chars * failed[by_line.texts])
        base_failed = (counts < LEAST_WORDS) | (repeats > MOST_REPEATED * counts)
        out = {
            "id": part["id"], "n_words": counts, "word_chars": word_chars.astype(np.int64), "n_symbols": words.sums(symbols).astype(np.int64),
            "n_dup_lines": np.bincount(again, minlength=total), "n_repeat_words": repeats.astype(np.int64),
            "base_failed": base_failed, "kept": ~base_failed & (removed <= MOST_REMOVED * word_chars), "n_failed_lines": np.bincount(line_owner, failed, total).astype(np.int64),
        }
        if with_text:
            changed, cleaned = np.unique(line_owner[failed]), texts.to_pylist()
            edges = np.searchsorted(line_owner, np.arange(total + 1))
            for number in changed.tolist():
                start, end = edges[number], edges[number + 1]
                cleaned[number] = "\n".join(line for line, bad in zip(lines[start:end].to_pylist(), failed[start:end]) if not bad)
            out["clean_text"] = pa.array(cleaned, pa.string())
        return out

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_failed_lines long"
    found = map_texts(docs, {"id": id_column, "text": text_column}, schema + ", clean_text string" * with_text, lambda: work)
    return found.withColumnRenamed("id", id_column)
