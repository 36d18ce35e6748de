"""Hard negatives for training embeddings, by exact packed inner products.

A negative is a row of another label that scores a little below a positive. Scores are
integers, which makes it possible to compute several at once: candidates are shifted to be
non-negative, put side by side into fields of one 64-bit integer, and multiplied together
with each component of the anchor. No field can overflow into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.session import fresh_folder, shuffle_partitions

#: The most rows that meet in one task: anchors and candidates.
ANCHORS, CANDIDATES = 4096, 65536
#: Scores held at once.
SCORES = 1 << 21
NO_SCORE = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of integer vectors: a slice of anchors and their score with each row.

    A vector with fewer components counts as padded with zeros.
    """
    shared = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :shared], rows[:, :shared]
    low, floor = int(anchors.min(initial=0)), int(rows.min(initial=0))
    most = shared * (int(anchors.max(initial=0)) - low) * (int(rows.max(initial=0)) - floor)
    width = max(1, most.bit_length())
    if width > 63:
        raise OverflowError("components are too large: scores must fit 64 bits")
    fields = 64 // width
    each = -(-len(rows) // fields)
    wide = np.zeros((shared, each), np.uint64)
    for field in range(fields):
        part = rows[field * each : (field + 1) * each]
        wide[:, : len(part)] |= (part.T - floor).astype(np.uint64) << np.uint64(field * width)
    shifted, mask = (anchors - low).astype(np.uint64), np.uint64((1 << width) - 1)
    # a.c from (a - low).(c - floor), which is what the fields hold
    by_anchor, by_row = floor * (anchors - low).sum(1), low * rows.sum(1)
    step = max(1, SCORES // max(1, len(rows)))
    for start in range(0, len(anchors), step):
        part = slice(start, start + step)
        product = np.einsum("ad,dk->ak", shifted[part], wide)
        scores = np.concatenate([(product >> np.uint64(field * width)) & mask for field in range(fields)], axis=1)
        yield part, scores[:, : len(rows)].astype(np.int64) + by_anchor[part, None] + by_row


def highest(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lines, places and values of the highest scores of each line, the first place first
    among equals. The scores taken are erased."""
    for _ in range(min(count, scores.shape[1])):
        lines, places = np.arange(len(scores)), scores.argmax(1)
        values = scores[lines, places]
        found = values > NO_SCORE
        yield lines[found], places[found], values[found]
        scores[lines, places] = NO_SCORE


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer lists as lines of one matrix, padded with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """Bring every anchor together with every row, in groups of bounded size.

    Rows fall into parts by their id, and so do anchors; each pair of parts is a group.
    work: from two tables to arrays of output columns.
    """
    parts = max(-(-counts[1] // CANDIDATES), min(shuffle_partitions(rows.sparkSession), -(-counts[1] // 4096)), 1)
    blocks = max(1, -(-counts[0] // ANCHORS))
    part, block = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.select("*", block.cast("int").alias("block"), every(parts).alias("part"))
    right = rows.select("id", "label", "vector", part.cast("int").alias("part"), every(blocks).alias("block"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        found = list(work(some, others.sort_by("id"))) if len(some) and len(others) else []
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *column]) for name, column in zip(names, zip(*found) if found else [()] * len(names))})

    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(run, schema)


def usable_vectors(vectors: DataFrame, scale: int, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """One row for each id, its vector in whole steps of 1/scale."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    entries = F.col(f"`{vector_column}`")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"), entries.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    steps = F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    return rows.select("id", F.struct("label", steps.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], *, scale: int = 256, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives inside a band.

    is_anchor: from the id to whether the row is an anchor.
    positives: how many other rows of the anchor's label count, highest score first.
    negatives: how many rows of other labels to return for each positive, of those whose
    score is between band[0] and band[1] percent of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Equal scores are ordered by id. Ids and labels are integers. Rows with a
    null id, label, vector or component, or a component that isn't finite, take no part; of
    several rows with one id the least (by label, then vector) does. Shorter vectors count
    as padded with zeros. Without anchors, or without other rows, there is no result.

    Every anchor meets every row twice: once for positives, once for negatives.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "hard-negatives")
    usable_vectors(vectors, scale, id_column, label_column, vector_column).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.where(is_anchor(F.col("id")))
    counts = anchors.count(), rows.count()

    def same_label(some: pa.Table, others: pa.Table):
        ids, labels, other_ids, other_labels = (table[name].to_numpy() for table in (some, others) for name in ("id", "label"))
        for part, scores in packed_scores(matrix(some["vector"]), matrix(others["vector"])):
            scores[(labels[part, None] != other_labels) | (ids[part, None] == other_ids)] = NO_SCORE
            for lines, places, values in highest(scores, positives):
                yield ids[part][lines], other_ids[places], values

    ranked = lambda found, keys, score, other: found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other)))
    near = meet(anchors, rows, counts, same_label, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id").where(F.col("rank") <= positives)
    wanted = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    wanted = wanted.select(F.col("anchor_id").alias("id"), F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores"))
    anchors.join(wanted, "id").write.parquet(f"{folder}/anchors")

    def other_label(some: pa.Table, others: pa.Table):
        ids, labels, other_ids, other_labels = (table[name].to_numpy() for table in (some, others) for name in ("id", "label"))
        near_ids, near_scores = matrix(some["positive_ids"]), matrix(some["positive_scores"])
        known = np.arange(near_ids.shape[1]) < some["positive_ids"].combine_chunks().value_lengths().to_numpy()[:, None]
        least, most = -(-near_scores * band[0] // 100), near_scores * band[1] // 100
        for part, scores in packed_scores(matrix(some["vector"]), matrix(others["vector"])):
            scores[labels[part, None] == other_labels] = NO_SCORE
            for place in range(near_ids.shape[1]):
                inside = (scores >= least[part, place, None]) & (scores <= most[part, place, None]) & known[part, place, None]
                for lines, places, values in highest(np.where(inside, scores, NO_SCORE), negatives):
                    yield ids[part][lines], near_ids[part][lines, place], near_scores[part][lines, place], other_ids[places], values

    found = meet(spark.read.parquet(f"{folder}/anchors"), rows, counts, other_label,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id").where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
