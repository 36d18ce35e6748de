"""Language identification by unigrams over pieces, summed over all segmentations.

Each language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum, over every way to cut it into pieces, of the
product of their probabilities; a forward pass over the word computes it. The
language under which a text is most probable is its language.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.texts import map_rows, map_texts, split_words

UNDETERMINED = "und"
#: A longer word is scored in runs of this length, so that its probability stays a normal number.
RUN = 32
#: Runs that are scored together, which bounds the memory.
RUNS_AT_ONCE = 10_000
#: For a character that no piece covers, in every language.
UNKNOWN = 1e-8
#: Added to the count of each piece in each language.
SMOOTHING = 0.5
WORD_START = "▁"


@lru_cache(maxsize=1)
def processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def hash_text(points: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Hash of a text and the character after it."""
    return (out + points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """Finds vocabulary pieces inside words by hash."""

    def __init__(self, pieces: list[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        self.longest = max(map(len, pieces), default=0)
        for step in range(self.longest):
            inside = np.fromiter((len(piece) > step for piece in pieces), bool, len(pieces))
            points = np.fromiter((ord(piece[step]) for piece in pieces if len(piece) > step), np.int64, inside.sum())
            hashes[inside] = hash_text(points, hashes[inside])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.first = np.zeros(1 << 20, bool)  # a quick no for most texts that are no piece
        self.first[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that belong to pieces, and those pieces."""
        places = np.flatnonzero(self.first[hashes >> np.uint64(44)])
        slots = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        match = self.hashes[slots] == hashes[places]
        return places[match], self.order[slots[match]]


def run_scores(runs: list[str], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Natural log of each run's probability in each language; the longest runs come first."""
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    longest = int(lengths[0])
    grid = np.zeros((longest, len(runs)), np.uint32)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grid[places, np.repeat(np.arange(len(runs)), lengths)] = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32)

    forward = np.zeros((longest + 1, len(runs), chances.shape[1]))
    forward[0] = 1
    active = np.searchsorted(-lengths, -np.arange(longest + 1), side="right").tolist()  # runs with that many characters
    for start in range(longest):
        forward[start + 1, : active[start + 1]] += forward[start, : active[start + 1]] * UNKNOWN
        hashes = np.zeros(len(runs), np.uint64)
        for end in range(start + 1, min(start + table.longest, longest) + 1):
            hashes = hash_text(grid[end - 1, : active[end]], hashes[: active[end]])
            places, pieces = table.find(hashes)
            forward[end, places] += forward[start, places] * chances[pieces]
    return np.log(forward[lengths, np.arange(len(runs))])


def word_scores(words: list[str], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability in each language.

    chances: probability of each piece in each language.
    """
    runs = [(part[start : start + RUN], number) for number, word in enumerate(words) for part in [WORD_START + word] for start in range(0, len(part), RUN)]
    runs.sort(key=lambda run: -len(run[0]))
    scores = np.zeros((len(words), chances.shape[1]))
    for start in range(0, len(runs), RUNS_AT_ONCE):
        texts, owners = zip(*runs[start : start + RUNS_AT_ONCE])
        np.add.at(scores, np.array(owners), run_scores(list(texts), table, chances))
    return scores


def count_pieces(docs: DataFrame, language: str, text_column: str, vocabulary: str | None) -> DataFrame:
    """How often each piece occurs in the texts of each language."""

    def make():
        model = processor(vocabulary_path(vocabulary))

        def work(part: pa.RecordBatch) -> dict:
            languages = part["language"].dictionary_encode()
            words = split_words(part["text"])
            names, spoken = languages.dictionary, languages.indices.to_numpy(zero_copy_only=False)
            keys, counts = np.unique(words.codes * len(names) + spoken[words.texts], return_counts=True)
            encoded = model.encode(words.vocabulary.to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((piece for word in encoded for piece in word), np.int64, sizes.sum())
            starts, lengths = (np.cumsum(sizes) - sizes)[keys // len(names)], sizes[keys // len(names)]
            inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            totals = np.bincount(flat[inside] * len(names) + np.repeat(keys % len(names), lengths), np.repeat(counts, lengths))
            found = np.flatnonzero(totals)
            return {"language": names.take(pa.array(found % len(names))), "piece": found // len(names), "n": totals[found].astype(np.int64)}

        return work

    known = docs.where(F.col(f"`{language}`").isNotNull() & F.col(f"`{text_column}`").isNotNull())
    parts = map_texts(known, {"text": text_column, "language": language}, "language string, piece long, n long", make)
    return parts.groupBy("language", "piece").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, training: Column, text_column: str, language_column: str, vocabulary: str | None) -> Callable[[], Callable]:
    """Learn from some rows; gives what makes, in a task, the function from texts to
    their languages and scores."""
    counted = count_pieces(docs.where(training), language_column, text_column, vocabulary).toPandas()
    languages = sorted(counted["language"].unique())
    counts = counted.pivot(index="piece", columns="language", values="n").fillna(0)[languages] if languages else counted
    pieces, table = counts.index.to_numpy(), counts.to_numpy(np.float64) if languages else None

    def make():
        model = processor(vocabulary_path(vocabulary))
        if languages:
            every = [model.id_to_piece(piece) for piece in range(model.get_piece_size())]
            usable = [piece for piece in range(len(every)) if not (model.is_byte(piece) or model.is_control(piece) or model.is_unknown(piece))]
            chances = np.zeros((len(every), len(languages)))
            chances[pieces] = table
            chances = chances[usable] + SMOOTHING
            chances /= chances.sum(0)
            finder = PieceTable([every[piece] for piece in usable])

        def identify(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            if not languages:
                return pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))
            words = split_words(texts)
            letters = np.fromiter((any(map(str.isalpha, word)) for word in words.vocabulary.to_pylist()), bool, len(words.vocabulary))
            has_letter = words.sums(letters[words.codes]) > 0
            scores = word_scores(words.vocabulary.to_pylist(), finder, chances)
            totals = np.stack([words.sums(scores[words.codes, language]) for language in range(len(languages))], 1)
            posterior = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            best = pa.array(languages, pa.string()).take(pa.array(totals.argmax(1)))
            return pc.if_else(pa.array(has_letter), best, UNDETERMINED), np.where(has_letter, posterior, 0.0)

        return identify

    return make


def identify_languages(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every text, with its posterior probability.

    training: which rows to learn from, by text and language_column; neither that
    column nor any other but the text plays a part in a prediction. What the driver
    gathers is one count for each vocabulary piece and language. A text that is null
    or has no letter is UNDETERMINED with score 0, as is every text if there is
    nothing to learn from. Of equally probable languages the first by name wins.
    vocabulary: path of a sentencepiece model, else piece_bpe_32k.model in the
    folder TOKENIZER_DIR.
    """
    learned = train(docs, training, text_column, language_column, vocabulary)

    def make():
        identify = learned()

        def work(part: pa.RecordBatch) -> dict:
            found, scores = identify(part["text"])
            return {"id": part["id"], "lang_pred": found, "score": scores}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    found = map_texts(docs, {"id": id_column, "text": text_column}, f"id {kind}, lang_pred string, score double", make)
    return found.withColumnRenamed("id", id_column)


def label_documents(docs: DataFrame, text_column: str = "text", language_column: str = "lang", vocabulary: str | None = None) -> DataFrame:
    """The rows whose text has a letter; those without a language get the predicted one.

    All rows that have a language are learned from and keep it; if none has, it stays
    null. Each row is judged by its own text in one pass, so ids may repeat and nothing
    is shuffled.
    """
    learned = train(docs, F.col(f"`{language_column}`").isNotNull(), text_column, language_column, vocabulary)

    def make():
        identify = learned()

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            found, _ = identify(part[text_column])
            place = part.schema.get_field_index(language_column)
            known = pc.if_else(pc.equal(found, UNDETERMINED), pa.scalar(None, pa.string()), found)
            labelled = part.set_column(place, part.schema.field(place), pc.coalesce(part[language_column], known))
            return labelled.filter(pc.match_substring_regex(part[text_column], r"\p{L}"))

        return work

    return map_rows(docs, text_column, make)
