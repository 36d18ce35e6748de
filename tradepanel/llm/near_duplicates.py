"""Near-duplicate documents by an LSH forest of MinHash signatures.

1. Each text becomes a set of word runs, and the set a signature of 64 minimum
   hashes. Texts with equal sets become one, however many there are.
2. The signatures are sorted in 20 orders, each beginning with three other hashes.
   Neighbours in an order share the longest common prefix, as deep as the texts
   around them allow. Neighbours whose signatures agree well enough form families.
3. Families are the only places where links can be. Inside, links are confirmed on
   the full sets. A large family is cut into blocks; what a block leaves apart then
   visits those other blocks where it can have a link: a text there shares a value
   that is rare in the family, or has almost no rare values. So pages that share
   nothing but a template stay where they are. No task holds more than a block, and
   pairs that are connected already are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.graphs import components
from tradepanel.llm.texts import free_name, map_texts, mix, shingles, split_words, word_hashes
from tradepanel.session import checkpoint_root

HASHES, PREFIX, ORDERS = 64, 3, 20
#: Hashes of two signatures that may differ inside a family; half of them is far below any link.
MOST_DIFFERENT = 32
BLOCK = 400
#: A value is frequent in a family if so many texts of the family's first block hold it.
FREQUENT = 4
#: Texts whose sets are sorted together: their numbers take the 13 bits above a value.
SORTED_TEXTS = 1 << 13


def text_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text as numbers of 51 bits, in order, and where each text begins."""
    sets, edges = [], [np.zeros(1, np.int64)]
    for first in range(0, len(texts), SORTED_TEXTS):
        part = texts.slice(first, SORTED_TEXTS)
        words = split_words(part, lower=True)
        values, owner = shingles(words, size, word_hashes(words.vocabulary))
        keys = np.unique(owner.astype(np.uint64) << np.uint64(51) | values >> np.uint64(13))
        sets.append(keys & np.uint64((1 << 51) - 1))
        edges.append(edges[-1][-1] + np.searchsorted(keys >> np.uint64(51), np.arange(1, len(part) + 1)))
    return np.concatenate(sets), np.concatenate(edges)


def sketch(texts: DataFrame, size: int) -> DataFrame:
    """Set size, digest of the set, and signature of each text.

    regions: for each order a hash of its first PREFIX values; deeper: the two values
    after them; signature: four bits of each value.
    """
    seeds = np.random.default_rng(1).integers(0, 2**63, HASHES, np.int64).astype(np.uint64)

    def work(part: pa.RecordBatch) -> dict:
        values, edges = text_sets(part["text"], size)
        counts, full = np.diff(edges), np.flatnonzero(np.diff(edges))
        digests, signature = np.zeros((len(part), 2), np.uint64), np.zeros((len(part), HASHES), np.uint64)
        if len(full):
            for place, seed in enumerate(seeds[:2]):
                digests[full, place] = np.add.reduceat(mix(mix(values + seed)), edges[:-1][full])
            for place, seed in enumerate(seeds):
                signature[full, place] = np.minimum.reduceat(mix(values ^ seed), edges[:-1][full]) >> np.uint64(32)
        places = (np.arange(ORDERS)[:, None] * PREFIX + np.arange(PREFIX + 2)) % HASHES
        path = signature[:, places]
        region = np.arange(ORDERS, dtype=np.uint64)[None, :]
        for step in range(PREFIX):
            region = mix(region + path[:, :, step])
        deeper = path[:, :, PREFIX] << np.uint64(31) | path[:, :, PREFIX + 1] >> np.uint64(1)
        nibbles = ((signature & np.uint64(15)).reshape(-1, 4, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)
        listed = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.int64).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
        return {"id": part["id"], "text_hash": part["text_hash"], "n_shingles": counts.astype(np.int64), "digest": listed(digests), "regions": listed(region), "deeper": listed(deeper), "signature": listed(nibbles)}

    schema = "id long, text_hash long, n_shingles long, digest array<long>, regions array<long>, deeper array<long>, signature array<long>"
    return map_texts(texts, {"id": "id", "text": "text", "text_hash": "text_hash"}, schema, lambda: work)


def families(texts: DataFrame) -> DataFrame:
    """Texts that may have links, by family: node and component."""
    rows = texts.select("id", F.explode(F.arrays_zip("regions", "deeper")).alias("path")).select("id", "path.*")
    before = F.lag("id").over(Window.partitionBy("regions").orderBy("deeper", "id"))
    pairs = rows.select("id", before.alias("other")).where("other is not null")
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    signed = texts.select("id", "signature")
    pairs = pairs.join(signed.toDF("a", "one"), "a").join(signed.toDF("b", "two"), "b")
    differ = lambda place: F.expr(f"bit_count((x{place} | shiftrightunsigned(x{place}, 1) | shiftrightunsigned(x{place}, 2) | shiftrightunsigned(x{place}, 3)) & 1229782938247303441L)")
    pairs = pairs.select("a", "b", *(F.col("one")[place].bitwiseXOR(F.col("two")[place]).alias(f"x{place}") for place in range(4)))
    return components(pairs.where(sum(map(differ, range(4)), F.lit(0)) <= MOST_DIFFERENT).select("a", "b"))


class Sets:
    """Sets of texts that are compared with each other."""

    def __init__(self, texts: pa.Array, size: int, share: int):
        self.values, self.edges = text_sets(texts, size)
        self.sizes, self.share = np.diff(self.edges), share

    def linked(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which of the sets at these places share at least share percent of all values with a set."""
        sizes = self.sizes[others]
        places = np.repeat(self.edges[:-1][others] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        values = self.values[places]
        found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
        shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * shared >= self.share * (len(one) + sizes - shared)

    def __getitem__(self, place: int) -> np.ndarray:
        return self.values[self.edges[place] : self.edges[place + 1]]


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, from sorted batches."""
    kept, now = [], None
    for batch in batches:
        values = list(zip(*(batch[key].to_pylist() for key in keys)))
        edges = [0, *(place for place in range(1, len(values)) if values[place] != values[place - 1]), len(values)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                if values[start] != now and kept:
                    yield pa.Table.from_batches(kept).combine_chunks()
                    kept = []
                now = values[start]
                kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def chunk(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks)


def frequent_values(texts: DataFrame, size: int) -> DataFrame:
    """Values that many texts of a family hold: family and frequent. texts: text and family, a block of each."""

    def run(batches):
        for table in groups(batches, ["family"]):
            values, counts = np.unique(text_sets(chunk(table, "text"), size)[0], return_counts=True)
            frequent = values[counts >= FREQUENT].astype(np.int64)
            yield pa.RecordBatch.from_pydict({"family": chunk(table, "family")[:1], "frequent": pa.array([frequent], pa.list_(pa.int64()))})

    return texts.select("text", "family").repartition("family").sortWithinPartitions("family").mapInArrow(run, "family long, frequent array<long>")


def rare_values(sets: Sets, frequent: np.ndarray) -> dict[str, pa.Array]:
    """Of each set: n_frequent, n_rare, and the first of its rare values.

    If two linked sets have rare values in common, the first of these is among as many
    values of each set as a link may leave out, and one more. No others are listed.
    """
    rare, owner = ~np.isin(sets.values, frequent), np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    before = np.concatenate([[0], np.cumsum(rare)])
    counts = np.diff(before[sets.edges])
    most = sets.sizes + 1 + -sets.share * sets.sizes // 100
    listed = rare & (before[:-1] - before[sets.edges[:-1]][owner] < most[owner])
    edges = np.concatenate([[0], np.cumsum(listed)])[sets.edges]
    rare_lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sets.values[listed].astype(np.int64)))
    return {"n_frequent": pa.array(sets.sizes - counts), "n_rare": pa.array(counts), "rare": rare_lists}


def link_blocks(members: DataFrame, frequent: DataFrame, size: int, share: int) -> DataFrame:
    """Components inside each block: id, head (of its component there), is_main, and
    what rare_values tells of texts in families of several blocks.

    members: id, text, family, block. frequent: a row for each block of such families:
    family, block, frequent. The head is the text with most links found; the main
    component of a block is its largest.
    """

    def run(batches):
        for table in groups(batches, ["family", "block"]):
            frequent = None
            if not table["id"][0].is_valid:
                frequent, table = np.array(table["frequent"][0].as_py() or [], np.uint64), table.slice(1)
                if not len(table):
                    continue
            ids, sets = chunk(table, "id").to_numpy(), Sets(chunk(table, "text"), size, share)
            label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for place in range(len(ids) - 1):
                others = place + 1 + np.flatnonzero(label[place + 1 :] != label[place])
                if len(others):
                    found = others[sets.linked(sets[place], others)]
                    links[place] += len(found)
                    links[found] += 1
                    label[np.isin(label, label[found])] = label[place]
            order = np.lexsort((-links, label))
            first = np.concatenate([[True], label[order][1:] != label[order][:-1]])
            heads = dict(zip(label[order][first].tolist(), order[first].tolist()))
            main = np.bincount(label).argmax()
            head = np.array([heads[value] for value in label.tolist()])
            nothing = dict.fromkeys(("n_frequent", "n_rare"), pa.nulls(len(ids), pa.int64())) | {"rare": pa.nulls(len(ids), pa.list_(pa.int64()))}
            found = {"id": ids, "family": chunk(table, "family"), "block": chunk(table, "block"), "head": ids[head], "is_main": label == main}
            yield pa.RecordBatch.from_pydict(found | (nothing if frequent is None else rare_values(sets, frequent)))

    rows = members.select("id", "text", "family", "block").unionByName(frequent, allowMissingColumns=True)
    ordered = rows.repartition("family", "block").sortWithinPartitions("family", "block", "id")  # the row without an id comes first
    return ordered.mapInArrow(run, "id long, family long, block long, head long, is_main boolean, n_frequent long, n_rare long, rare array<long>")


def blocks_to_visit(guests: DataFrame, crowded: DataFrame, share: int) -> DataFrame:
    """Other blocks of its family where a text can have links: id, family, head, part (its own block), block.

    Either a text there has a rare value in common with it, or the frequent values
    alone are enough for a link. These are at most its own n_frequent, so the rare values
    of both texts must then be few beside them; the block's text with fewest decides.
    """
    own = guests.select("id", "family", "head", F.col("block").alias("part"), "rare", ((100 - share) * F.col("n_frequent") - share * F.col("n_rare")).alias("spare"))
    holders = crowded.select("family", "block", F.explode("rare").alias("value")).distinct()
    sharing = own.select("id", "family", "head", "part", F.explode("rare").alias("value")).join(holders, ["family", "value"]).drop("value")
    plain = own.where("spare >= 0").drop("rare")
    most = plain.groupBy("family").agg(F.max("spare").alias("most"))
    lowest = crowded.groupBy("family", "block").agg((share * F.min("n_rare")).alias("needed")).join(most, "family").where("needed <= most").drop("most")
    alike = plain.join(lowest, "family").where("needed <= spare").drop("spare", "needed")
    return sharing.unionByName(alike).where("block <> part").distinct()


def visit_blocks(members: DataFrame, size: int, share: int) -> DataFrame:
    """Links between the blocks of a family, given by the heads of the linked texts: a and b.

    members: text, family, block, head, visitor and part. The visitors of a block come
    after its own texts, and are read a part at a time.
    """

    def run(batches):
        sets, label, key = None, None, None
        for table in groups(batches, ["family", "block", "visitor", "part"]):
            now, heads, texts = (table["family"][0].as_py(), table["block"][0].as_py()), chunk(table, "head").to_numpy(), Sets(chunk(table, "text"), size, share)
            if not table["visitor"][0].as_py():
                sets, label, key = texts, heads, now
            elif now == key:  # else no text fell into the block
                links, every = set(), np.arange(len(label))
                for place, head in enumerate(heads.tolist()):
                    links.update((head, other) for other in label[sets.linked(texts[place], every)].tolist())
                if links:
                    yield pa.RecordBatch.from_pydict(dict(zip(("a", "b"), map(pa.array, zip(*links)))))

    ordered = members.repartition("family", "block").sortWithinPartitions("family", "block", "visitor", "part")
    return ordered.select("text", "family", "block", "head", "visitor", "part").mapInArrow(run, "a long, b long")


def join_blocks(crowded: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """Head and component of the heads that links between blocks connect.

    crowded: what link_blocks found in families of several blocks.
    First all texts visit that are outside their block's main component, and the head
    of each. If main components of a family are still apart, all texts of those that do
    not belong to the most common group visit too; then no pair is left that could
    connect anything.
    """
    own = crowded.select("id", "family", "block", "head", F.lit(False).alias("visitor"), F.lit(0).cast("long").alias("part"))

    def visit(guests: DataFrame) -> DataFrame:
        away = blocks_to_visit(guests, crowded, share).withColumn("visitor", F.lit(True))
        return visit_blocks(texts.join(own.unionByName(away), "id"), size, share).distinct().checkpoint()

    links = visit(crowded.where("not is_main or id = head"))
    joined = components(links).withColumnRenamed("node", "head")
    mains = crowded.where("is_main and id = head").join(joined, "head", "left").select("family", "head", F.coalesce("component", "head").alias("component"))
    common = mains.groupBy("family").agg(F.mode("component", True).alias("common"))
    apart = mains.join(common, "family").where("component <> common").select("head").checkpoint()
    if apart.isEmpty():
        return joined
    return components(links.unionByName(visit(crowded.join(apart, "head", "left_semi")))).withColumnRenamed("node", "head")


def judge_rows(docs: DataFrame, size: int, share: int, id_column: str, text_column: str) -> DataFrame:
    """What find_near_duplicates tells of each row, under the name id, and the hash of its text.

    Ids may repeat, so rows are numbered; a number stands for its text in all steps between.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = sketch(texts, size).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # A text without words equals only itself under the same id.
    equal = [F.when(F.col("n_shingles") > 0, F.col("digest")[place]).otherwise(F.col(own)).alias(f"digest{place}") for place, own in enumerate(("id", "text_hash"))]
    itself = F.struct("id", "text_hash", "row")
    classes = sketches.where("id is not null").groupBy(*equal).agg(F.min(itself).alias("first"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"))
    classes = classes.withColumn("node", F.col("first.row")).checkpoint()
    signed = sketches.join(classes.where("n_shingles > 0").select(F.col("node").alias("row")), "row", "left_semi")
    related = families(signed.select(F.col("row").alias("id"), "regions", "deeper", "signature")).checkpoint()

    blocks = related.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = related.join(blocks, "component").select("node", F.col("component").alias("family"), F.pmod(F.xxhash64("node"), "blocks").alias("block"), "blocks")
    members = members.join(classes.select("node", "first.id", "first.text_hash"), "node").checkpoint()
    texts = texts.join(members, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    texts = texts.select(F.col("node").alias("id"), "text", "family", "block").checkpoint()  # all later steps read these few texts only
    several = members.where("blocks > 1").select("family", "block").distinct()
    frequent = several.join(frequent_values(texts.join(several.where("block = 0"), ["family", "block"], "left_semi"), size), "family", "left")
    linked = link_blocks(texts, frequent, size, share).checkpoint()
    crowded = linked.where("rare is not null")
    found = linked.join(join_blocks(crowded, texts.select("id", "text"), size, share), "head", "left")
    found = found.select(F.col("id").alias("node"), F.coalesce("component", "head").alias("group")).join(classes.select("node", "first"), "node")
    lowest = found.groupBy("group").agg(F.min("first").alias("lowest"))
    moved = classes.join(found.select("node", "group").join(lowest, "group"), "node", "left").where("copies > 1 or lowest <> first")
    moved = moved.select("digest0", "digest1", F.coalesce("lowest", "first").alias("lowest"))
    result = sketches.select("id", "text_hash", "row", "n_shingles", *equal).join(moved, ["digest0", "digest1"], "left")
    result = result.withColumn("lowest", F.when(F.col("id").isNotNull(), F.coalesce("lowest", itself)).otherwise(itself))
    return result.select("id", "text_hash", "n_shingles", F.col("lowest.id").alias("component_id"), (F.col("lowest.row") == F.col("row")).alias("kept"))


def find_near_duplicates(docs: DataFrame, words: int = 5, share: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of near-duplicates of every document: set size, lowest id, and whether it is the one to keep.

    Two documents are linked if their sets of runs of so many words (in lower case, A-Z)
    have at least share percent of their values in common; a component holds all that
    links reach. A shorter text's set is its whole sequence; a text that is null or has no
    word has an empty set and no links. Ids must be whole numbers; a document without
    an id is kept and has no component. One row of each component is kept, of its lowest
    id: of rows that repeat id and text one, and of several texts under one id each that is
    no copy. Two documents at exactly 80 percent are missed by all orders once in two
    million times.
    """
    return judge_rows(docs, words, share, id_column, text_column).drop("text_hash").withColumnRenamed("id", id_column)


def drop_near_duplicates(docs: DataFrame, words: int = 5, share: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, one of each component: that with the lowest id.

    Of rows that repeat id and text one stays, any of them if other columns differ.
    """
    judged = judge_rows(docs, words, share, id_column, text_column).where("id is not null")
    own_id, own_hash = free_name(docs, "extra_id"), free_name(docs, "extra_hash")
    extra = judged.groupBy(F.col("id").alias(own_id), F.col("text_hash").alias(own_hash)).agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
    extra = extra.where("not all_stay").drop("all_stay").checkpoint()
    same = (F.col(f"`{id_column}`").cast("long") == F.col(own_id)) & (F.xxhash64(F.col(f"`{text_column}`")) == F.col(own_hash))
    others, repeated = docs.join(extra.drop("one_stays"), same, "left_anti"), extra.where("one_stays").drop("one_stays")
    if repeated.isEmpty():
        return others
    return others.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_column, text_column]))
