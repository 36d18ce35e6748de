"""The stored observation table and its quarantine, kept current by merges.

Tables are parquet folders under a shared location. A merge appends only the
rows whose key is not stored yet (an anti join on the key), so merging the same
batch twice, or replaying a batch after a lost task or a restart, adds nothing.
Appends write new part files and never rewrite stored ones.

Observations are partitioned by commodity, several commodities to a part: they
grow with the data, and a folder for each would hold tiny files. A merge reads
only the parts of the commodities in its batch. Every row keeps the number of
the batch that brought it, so jobs can tell what a batch changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS
from tradepanel.functions.parsing import year_columns
from tradepanel.session import path_exists
from tradepanel.sources import balance

OBSERVATION_KEY = list(balance.OBSERVATION_COLUMNS)
QUARANTINE_KEY = list(balance.LINE_KEYS)

PARTS = 64

# Into how many tasks at most a merge deals the commodities of one part.
DEALS = 16

# Lines of a batch that one task of a merge takes, on average: their observations fit its memory.
LINES_OF_A_TASK = 50_000

# Rows of 64 bits each that tell the series of a batch from others.
WORDS = 1 << 18


def part(comcode: str = "comcode") -> Column:
    return F.pmod(F.col(comcode), F.lit(PARTS)).cast("int")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def merge_into(path: str, batch: DataFrame, keys: Sequence[str]) -> None:
    """Insert the batch rows whose key is not in the table at ``path``.

    The batch is made distinct on the key first. The first merge creates the
    table. Keys are never NULL in the tables this is used for.
    """
    fresh = batch.dropDuplicates(list(keys))
    stored = read_or_none(batch.sparkSession, path)
    if stored is not None:
        fresh = fresh.join(stored.select(*keys), list(keys), "left_anti")
    fresh.write.mode("append").parquet(path)


def read_parts(spark: SparkSession, path: str, parts: Sequence[int]) -> DataFrame:
    """Stored observations of the parts; the folders of others are not read."""
    return spark.read.parquet(path).where(F.col("part").isin(list(parts)))


def place_of_series() -> Column:
    return F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(64 * WORDS))


def bit_of_word(place: Column) -> Column:
    return F.pmod(place, F.lit(64)).cast("int")


def year_bits(columns: Sequence[str]) -> Column:
    """A bit for each year in which a line has a cell; every bit if no column is named by a year."""
    cells = [F.when(F.col(name).isNotNull(), F.shiftleft(F.lit(1).cast("long"), year % 64)).otherwise(F.lit(0).cast("long"))
             for name, year in year_columns(columns)]
    return reduce(Column.bitwiseOR, cells) if cells else F.lit(-1).cast("long")


def series_bits(series: DataFrame) -> DataFrame:
    """A bit for each hash of a series, 64 to a row: at most ``WORDS`` rows for any batch.

    ``series`` may be lines with their cells in columns named by year. A row then also tells
    the years in which its series have cells.
    """
    place = place_of_series()
    bits = series.select(F.shiftright(place, 6).alias("word"), bit_of_word(place).alias("bit"),
                         year_bits(series.columns).alias("years"))
    return bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.bit_or("years").alias("years"))


def of_series(observations: DataFrame, bits: DataFrame) -> DataFrame:
    """Observations of the series and years in ``bits``, and of the few others that share bits with them."""
    place = place_of_series()
    found = observations.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(bits), "word")
    return found.where((F.getbit("bits", bit_of_word(place)) == 1) & (F.getbit("years", bit_of_word(F.col("year"))) == 1)).drop(
        "word", "bits", "years")


def new_observations(batch: DataFrame, path: str, parts: Sequence[int], bits: DataFrame | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Distinct observations of a batch that are not stored yet.

    ``batch`` has a row for each observation, or one for each line with its numbers in columns
    named by year. Lines are split into observations after the shuffle, which then moves about
    half as much. Of the stored observations only those of the series and years in ``bits`` take part.

    Those of the batch and those stored meet in one shuffle, which finds repeats of both
    kinds. It deals whole commodities, so the values of a series stay side by side and
    compress well, and the rows of a part come out in few places, ready to be written.
    """
    rows, years = batch.withColumn("stored", F.lit(False)), year_columns(batch.columns)
    if path_exists(batch.sparkSession, path):
        stored = read_parts(batch.sparkSession, path, parts).select(*OBSERVATION_KEY, F.lit(True).alias("stored"))
        rows = rows.unionByName(stored if bits is None else of_series(stored, bits), allowMissingColumns=True)
    deal = F.pmod("comcode", F.lit(DEALS * PARTS))
    dealt = rows.withColumn("deal", deal).repartition(*[partitions] if partitions else [], "deal")
    if years:
        single = [F.struct("year", "value")] if "year" in rows.columns else []
        cells = F.array(*single, *[F.struct(F.lit(year).alias("year"), F.col(name).alias("value")) for name, year in years])
        dealt = dealt.select("deal", *SERIES_KEYS, "stored", F.explode(cells).alias("cell")).select(
            "deal", *SERIES_KEYS, "stored", "cell.*").where(F.col("value").isNotNull())
    found = dealt.groupBy("deal", *OBSERVATION_KEY).agg(F.bool_or("stored").alias("stored"))
    return found.where(~F.col("stored")).select(*OBSERVATION_KEY)


def merge_lines(lines: DataFrame, observations_path: str, quarantine_path: str,
                batch: int = 0) -> list[int]:
    """Load a batch of raw lines and merge it into the observation table.

    Malformed lines of the batch go to the quarantine table. Returns the parts of the
    observation table that hold the batch's commodities.
    """
    merge_into(quarantine_path, balance.malformed_lines(lines), QUARANTINE_KEY)
    codes = balance.well_formed(lines).select(*[balance.parse_code(c).alias(c) for c in SERIES_KEYS],
                                              *[name for name, _ in balance.named_years(lines)])
    sizes = codes.groupBy(part().alias("part")).count().collect()
    parts = sorted(row["part"] for row in sizes)
    partitions = max(lines.sparkSession.sparkContext.defaultParallelism,
                     math.ceil(sum(row["count"] for row in sizes) / LINES_OF_A_TASK))
    fresh = new_observations(balance.load_numbers(lines), observations_path, parts, series_bits(codes), partitions)
    (fresh.withColumns({"batch": F.lit(batch).cast("long"), "part": part()})
     .write.mode("append").partitionBy("part").parquet(observations_path))
    return parts
