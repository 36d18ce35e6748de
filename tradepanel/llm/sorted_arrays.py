"""Tables of numbers kept as sorted arrays in the shared folder and mapped into memory.

A table has one whole-number key and some value columns. Its rows are dealt over
shards by the remainder of the key; each shard is one file, sorted by key. Tasks map
the files instead of loading them, so all workers of a machine share one copy.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_IN_SHARD = 2_000_000


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder name as Spark gives it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_sorted(table: DataFrame, folder: str) -> int:
    """Write a table of key and numbers under a folder; returns the number of shards.

    A task writes under a name of its own and then renames, so a repeated task does no
    harm. All columns are stored in 8 bytes.
    """
    names = table.columns
    shards = max(1, -(-table.count() // ROWS_IN_SHARD))
    dealt = table.withColumn("shard", F.pmod("key", F.lit(shards))).repartition(shards, "shard").sortWithinPartitions("shard", "key")

    def write(batches):
        store, path = locate(folder)
        store.create_dir(path, recursive=True)
        now, parts = None, []

        def close():
            own = f"{path}/{uuid.uuid4().hex}"
            with store.open_output_stream(own) as out:
                for place in range(len(names)):
                    for part in parts:
                        out.write(part[place].tobytes())
            store.move(own, f"{path}/{now}")
            return pa.RecordBatch.from_pydict({"shard": pa.array([now], pa.int64())})

        for batch in batches:
            shard = np.asarray(batch["shard"])
            columns = [np.asarray(batch[name]) for name in names]
            edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    if shard[start] != now:
                        if now is not None:
                            yield close()
                        now, parts = int(shard[start]), []
                    parts.append([column[start:end] for column in columns])
        if now is not None:
            yield close()

    dealt.mapInArrow(write, "shard long").count()
    return shards


class SortedArrays:
    """Look up keys in a table that write_sorted wrote. kinds: type of each column, key first."""

    def __init__(self, folder: str, shards: int, kinds: tuple[str, ...]):
        store, path = locate(folder)
        self.kinds = kinds
        self.shards = [self._map(store, f"{path}/{shard}") for shard in range(shards)]

    def _map(self, store: fs.FileSystem, path: str) -> list[np.ndarray]:
        size = store.get_file_info(path).size
        if not size:  # no key has this remainder
            return [np.zeros(0, kind) for kind in self.kinds]
        if isinstance(store, fs.LocalFileSystem):
            whole = np.memmap(path, np.int64, "r")
        else:  # a private copy that ends with the process
            with tempfile.TemporaryFile() as own, store.open_input_stream(path) as source:
                while part := source.read(1 << 24):
                    own.write(part)
                own.flush()
                whole = np.memmap(own, np.int64, "r")
        return [column.view(kind) for column, kind in zip(whole.reshape(len(self.kinds), -1), self.kinds)]

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Values of each key, 0 where it is missing. Sorted keys are found faster."""
        out = [np.zeros(len(keys), kind) for kind in self.kinds[1:]]
        shard = keys % len(self.shards)
        for number, (known, *values) in enumerate(self.shards):
            places = np.flatnonzero(shard == number)
            if len(known) and len(places):
                slots = np.minimum(np.searchsorted(known, keys[places]), len(known) - 1)
                match = known[slots] == keys[places]
                for column, value in zip(out, values):
                    column[places[match]] = value[slots[match]]
        return out


@lru_cache(maxsize=16)
def mapped(folder: str, shards: int, kinds: tuple[str, ...]) -> SortedArrays:
    return SortedArrays(folder, shards, kinds)
