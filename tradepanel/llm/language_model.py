"""Scoring of texts by an n-gram model with interpolated modified Kneser-Ney smoothing.

The model runs over pieces of words from a fixed public vocabulary, so it gives every
text a probability, whatever words it holds. A piece is a number of 15 bits and an
n-gram of up to four pieces is one whole number, so no two n-grams are ever confused.
Spark counts n-grams and everything that smoothing needs; the tables are kept as
sorted arrays (sorted_arrays.py), which the scoring tasks map into memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.language_id import processor, vocabulary_path
from tradepanel.llm.sorted_arrays import mapped, write_sorted
from tradepanel.llm.texts import WordMemory, Words, join_runs, map_texts, split_words, word_hashes
from tradepanel.session import fresh_folder

ORDER = 3
PIECE_BITS = 15
#: Numbers beside the pieces: the end of a text, and what stands before its beginning.
END, BEFORE = (1 << PIECE_BITS) - 2, (1 << PIECE_BITS) - 1
#: The end of a text as a word; no word is this text.
END_WORD = "\n"


@lru_cache(maxsize=1)
def word_pieces(path: str) -> WordMemory:
    model = processor(path)
    if model.get_piece_size() > END:
        raise ValueError("the vocabulary is too large")
    return WordMemory(lambda words: [np.array(pieces, np.uint16).tobytes() for pieces in model.encode(words, num_threads=1)])


def grams(words: Words, remember: WordMemory, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each piece and at the end of each text, and its text."""
    each = remember(words.vocabulary.to_pylist())
    sizes = np.fromiter(map(len, each), np.int64, len(each)) // 2
    flat, places = np.frombuffer(b"".join(each), np.uint16), np.cumsum(sizes) - sizes
    pieces = flat[join_runs(places[words.codes], sizes[words.codes])].astype(np.int64)
    counts = words.sums(sizes[words.codes]).astype(np.int64)
    width = order - 1
    owner = np.repeat(np.arange(len(counts)), counts + order)  # room for BEFORE and END
    starts = np.cumsum(counts + order) - counts - order
    line = np.full(len(owner), BEFORE)
    line[join_runs(starts + width, counts)] = pieces
    line[starts + width + counts] = END
    keys = np.zeros(len(line) - width, np.int64) if len(line) else np.zeros(0, np.int64)
    for step in range(order if len(line) else 0):
        keys = keys << PIECE_BITS | line[step : step + len(keys)]
    inside = owner[: len(keys)] == owner[width:] if len(line) else np.zeros(0, bool)
    return keys[inside], owner[: len(keys)][inside]


@dataclass
class LanguageModel:
    """Where the tables of a model are and the numbers that go with them."""

    folder: str
    shards: dict[str, int]
    discounts: list[tuple[float, float, float]]  # by order, from 1
    tokens: int
    distinct: int

    def table(self, name: str, *kinds: str):
        return mapped(f"{self.folder}/{name}", self.shards[name], ("int64", *kinds))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the last piece of each n-gram after the others."""
        chance = np.full(len(keys), 1.0 / END)
        for order in range(1, len(self.discounts) + 1):
            own = keys & ((1 << PIECE_BITS * order) - 1)
            count, = self.table(f"grams{order}", "int64").find(own)
            total, spare = self.table(f"contexts{order}", "int64", "float64").find(own >> PIECE_BITS)
            less = np.array([0.0, *self.discounts[order - 1]])[np.minimum(count, 3)]
            chance = np.where(total > 0, (count - less) / np.maximum(total, 1) + spare * chance, chance)
        return np.log10(chance)


def discounts(grams_table: DataFrame) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes from counts of 1, 2, and 3 or more."""
    found = dict(grams_table.where("n < 5").groupBy("n").count().collect())
    one, two, three, four = (found.get(count, 0) for count in range(1, 5))
    if not (one and two and three):
        return 0.5, 0.5, 0.5
    share = one / (one + 2 * two)
    taken = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return tuple(float(min(max(value, 0.1), count - 0.1)) for count, value in enumerate(taken, 1))


def train(docs: DataFrame, text_column: str = "text", order: int = ORDER, vocabulary: str | None = None) -> LanguageModel:
    """Count the n-grams and words of all texts and store the model in the shared folder."""
    spark = docs.sparkSession

    def make():
        remember, end = word_pieces(vocabulary_path(vocabulary)), word_hashes(pa.array([END_WORD])).astype(np.int64)

        def work(part: pa.RecordBatch) -> dict:
            words = split_words(part["text"], lower=True)
            keys, counts = np.unique(grams(words, remember, order)[0], return_counts=True)
            own = np.append(word_hashes(words.vocabulary).astype(np.int64), end)
            times = np.append(np.bincount(words.codes, minlength=len(own) - 1), len(part))
            return {"is_word": np.repeat([False, True], [len(keys), len(own)]), "key": np.concatenate([keys, own]), "n": np.concatenate([counts, times])}

        return work

    folder = fresh_folder(spark, "language-model")
    counted = map_texts(docs, {"text": text_column}, "is_word boolean, key long, n long", make).groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    counted.write.partitionBy("is_word").parquet(f"{folder}/counts")
    counted = spark.read.schema("key long, n long, is_word boolean").parquet(f"{folder}/counts")

    words = counted.where("is_word").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards, taken = {"words": write_sorted(words, f"{folder}/words")}, []
    level = counted.where("not is_word").select("key", "n")
    for size in range(order, 0, -1):
        if size < order:  # in how many ways the shorter n-gram is continued to the left
            level = level.groupBy(F.col("key").bitwiseAND((1 << PIECE_BITS * size) - 1).alias("key")).agg(F.count("*").alias("n")).checkpoint()
        less = discounts(level)
        spare = F.sum(F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])) / F.sum("n")
        contexts = level.groupBy(F.shiftright("key", PIECE_BITS).alias("key")).agg(F.sum("n").alias("total"), spare.alias("spare"))
        shards |= {f"grams{size}": write_sorted(level, f"{folder}/grams{size}"), f"contexts{size}": write_sorted(contexts, f"{folder}/contexts{size}")}
        taken.insert(0, less)
    return LanguageModel(folder, shards, taken, tokens, distinct)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every text under a model of the training rows.

    training: which rows to learn from. Words are compared in lower case (A-Z); a null
    text counts as empty, and each text has an end, which counts as a token. base_score
    is that of single words with one added to each count; n_known tells how many tokens
    occur in the training texts, which have train_tokens tokens. Perplexity per token is
    10 ** (-score / n_tokens).
    """
    model = train(docs.where(training), text_column, order, vocabulary)

    def make():
        remember, end = word_pieces(vocabulary_path(vocabulary)), word_hashes(pa.array([END_WORD])).astype(np.int64)
        known = model.table("words", "int64")
        base = lambda count: np.log10((count + 1) / (model.tokens + model.distinct + 1))
        (end_count,) = known.find(end)[0].tolist()

        def work(part: pa.RecordBatch) -> dict:
            words = split_words(part["text"], lower=True)
            counts = known.find(word_hashes(words.vocabulary).astype(np.int64))[0]
            keys, owner = grams(words, remember, order)
            distinct, places = np.unique(keys, return_inverse=True)
            return {
                "id": part["id"], "n_tokens": words.counts + 1, "n_known": (words.sums((counts > 0)[words.codes]) + (end_count > 0)).astype(np.int64),
                "train_tokens": np.full(len(part), model.tokens), "base_score": words.sums(base(counts)[words.codes]) + base(end_count),
                "score": np.bincount(owner, model.log10(distinct)[places], len(part)),
            }

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_texts(docs, {"id": id_column, "text": text_column}, schema, make).withColumnRenamed("id", id_column)
