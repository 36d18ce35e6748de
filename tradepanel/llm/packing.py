"""Packing of tokenized documents into training sequences of a fixed length.

Only lengths decide which documents share a sequence. So Spark counts the pieces of
each length, bin completion (bin_completion.py) turns those counts, at most one for
each length, into a plan, and each piece finds its place in the plan by its rank
among the pieces of its length. Documents never meet in one task or on the driver.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.bin_completion import Pattern, pack
from tradepanel.llm.texts import WordMemory, join_runs, map_texts, split_words
from tradepanel.session import checkpoint_root, shuffle_partitions

WORDS_AT_ONCE = 256


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordMemory:
    """Token ids of single words, for a tokenizer that never joins across white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    between, mark = next(iter(special.items()))

    def compute(words: list[str]) -> list[bytes]:
        """Ids of many words at once, told apart by a special token."""
        plain = [word if between not in word else "" for word in words]
        joined = [between.join(plain[start : start + WORDS_AT_ONCE]) + between for start in range(0, len(plain), WORDS_AT_ONCE)]
        ids = np.concatenate([np.array(found.ids, np.uint32) for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark).tolist()
        every, start, out = ids.tobytes(), 0, []
        for end in ends:
            out.append(every[4 * start : 4 * end])
            start = end + 1
        for place, word in enumerate(words):
            if between in word:
                out[place] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        return out

    return WordMemory(compute)


def token_pieces(docs: DataFrame, capacity: int, id_column: str = "doc_id", text_column: str = "text", end_token: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Pieces of each document's tokens: as many of capacity tokens as it fills, then the rest."""

    def make():
        remember = word_tokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

        def work(part: pa.RecordBatch) -> dict:
            words = split_words(part["text"])
            each = remember(words.vocabulary.to_pylist())
            sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
            flat, places = np.frombuffer(b"".join(each), np.uint32), np.cumsum(sizes) - sizes
            ids = flat[join_runs(places[words.codes], sizes[words.codes])]
            edges = np.concatenate([[0], np.cumsum(words.sums(sizes[words.codes]))]).astype(np.int64)
            out = {"row": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for row, (first, last) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                document = np.append(ids[first:last], np.uint32(end_token)).astype("<u4")
                for piece, start in enumerate(range(0, len(document), capacity)):
                    tokens = document[start : start + capacity]
                    for name, value in zip(out, (row, piece, start, len(tokens), zlib.crc32(tokens.tobytes()))):
                        out[name].append(value)
            return {"id": part["id"].take(pa.array(out.pop("row"), pa.int64()))} | {name: pa.array(values, pa.int32() if name == "piece" else pa.int64()) for name, values in out.items()}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = map_texts(docs, {"id": id_column, "text": text_column}, f"id {kind}, piece int, start long, length long, ids_crc32 long", make)
    return pieces.withColumnRenamed("id", id_column)


def rank_in_length(pieces: DataFrame, id_column: str) -> DataFrame:
    """Number the pieces of each length from 0. Pieces are ranked inside buckets,
    so that a length shared by many documents is spread over many tasks."""
    buckets = shuffle_partitions(pieces.sparkSession)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(id_column, "piece"), F.lit(buckets)))
    ranked = dealt.withColumn("within", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(id_column, "piece")) - 1)
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ranked.join(before, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("within")).drop("before", "within", "bucket")


def places(patterns: list[Pattern]) -> np.ndarray:
    """A row for each place in the plan, by length and first rank: length, first
    rank that goes there, its sequence (later ranks take the next ones), offset."""
    rows, used, sequence = [], {}, 0
    for sizes, copies in patterns:
        offset = 0
        for size in sizes:
            rows.append((size, used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + copies
            offset += size
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text", end_token: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of at most capacity tokens.

    A document is its tokens and end_token; a null or empty text is end_token alone.
    Only documents longer than capacity are cut. Returns a row for each piece, with
    its sequence and its offset there. Repeated rows are packed each on their own.
    tokenizer: path of a word-level byte-pair tokenizer's JSON file, else
    word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = token_pieces(docs, capacity, id_column, text_column, end_token, tokenizer).checkpoint()
    plan = places(pack({row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}, capacity))

    def locate(batches):
        for batch in batches:
            length, rank = (np.asarray(batch[name]) for name in ("length", "rank"))
            keys = plan[:, 0] << 44 | plan[:, 1]
            row = plan[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            columns = [batch[name] for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], [name for name in batch.schema.names if name != "rank"] + ["sequence_id", "offset"])

    kind = docs.schema[id_column].dataType.simpleString()
    ranked = rank_in_length(pieces, id_column).select(id_column, "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(locate, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
