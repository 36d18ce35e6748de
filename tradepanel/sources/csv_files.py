"""Balance files as CSV: writing raw lines back out, one file per source file,
and reading a folder of such files whose headers differ.

Balance files cover different year ranges, so their headers differ. A reader
that assumed one header would put values under the wrong years. Files are
therefore grouped by header first; each group is read with its own header and
the groups are stacked by column name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.functions.parsing import year_columns

# Code and label columns at the head of every balance file, in file order.
HEAD_COLUMNS = ("areacode", "areaname", "comcode", "comname", "elecode", "elename", "eleunit")

FILE_COLUMN = "file_name"

# Holds the text of a line with a wrong number of fields while it is read.
REJECTED = "rejected_line"

# Quotes inside a field are doubled and spaces kept, so every text reads back as it was.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def file_heads(lines: DataFrame) -> DataFrame:
    """Per file_name its header, which year columns (by name) are in it, and its first line_no.

    A header is the seven code and label columns, then every year column that is not NULL
    on some line of the file.
    """
    years = sorted(name for name, _ in year_columns(lines.columns))
    heads = lines.groupBy(FILE_COLUMN).agg(
        F.min("line_no").alias("first_line"), *(F.bool_or(F.col(year).isNotNull()).alias(year) for year in years))
    return heads.select(
        FILE_COLUMN, "first_line", F.array(*years).cast("array<boolean>").alias("kept"),
        F.concat_ws(",", *map(F.lit, HEAD_COLUMNS), *(F.when(F.col(year), F.lit(year)) for year in years)).alias("header"))


def quoted_line(cells: Sequence[Column]) -> Column:
    """A CSV line of cells, with quotes only where a cell needs them; NULL cells are left out."""
    quoted = lambda cell: F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.concat_ws(",", *(F.when(cell.rlike('[",\r\n]'), quoted(cell)).otherwise(cell) for cell in cells))


def write_balance_csv(lines: DataFrame, folder: str, as_line: Callable[[Sequence[Column]], Column] = quoted_line) -> str:
    """Write each source file's distinct lines, in line order, as one file below its header.

    ``as_line`` joins the cells of a line; those of years that its file lacks are NULL, all
    others are text. All files are written in one pass, whatever their
    headers: lines become text first, and the first line of a file brings its header along.
    Each source file lands in its own ``file_name=...`` folder.
    """
    years = sorted(name for name, _ in year_columns(lines.columns))
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    text = as_line([*map(filled, HEAD_COLUMNS), *(F.when(F.get("kept", F.lit(at)), filled(year)) for at, year in enumerate(years))])
    headed = F.when(F.col("line_no") == F.col("first_line"), F.concat("header", F.lit("\n"), "text")).otherwise(F.col("text"))
    # One small row per file: broadcast, so that the lines are shuffled only once, by file.
    (lines.join(F.broadcast(file_heads(lines)), FILE_COLUMN)
     .withColumn("text", text)
     .select(FILE_COLUMN, "line_no", headed.alias("value"))
     .repartition(FILE_COLUMN)
     .dropDuplicates([FILE_COLUMN, "line_no"])
     .sortWithinPartitions(FILE_COLUMN, "line_no")
     .select(FILE_COLUMN, "value")
     .write.partitionBy(FILE_COLUMN).text(folder))
    return folder


def source_name(path: Column) -> Column:
    """The source file a path stands for: its ``file_name=...`` folder, else its last part."""
    return F.coalesce(F.nullif(F.regexp_extract(path, rf"{FILE_COLUMN}=([^/]+)/", 1), F.lit("")),
                      F.regexp_extract(path, "([^/]+)$", 1))


def first_line(spark: SparkSession, path: str) -> str | None:
    """First line of a text file in any store that Spark can read, compressed or not."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        return line and line.removeprefix("\ufeff")
    finally:
        stream.close()


def file_headers(spark: SparkSession, folder: str, at_once: int = 16) -> list[tuple[str, str]]:
    """Path and first line of every file under ``folder``, by path.

    Only the start of each file is read, without a Spark job for it; ``at_once`` are read
    together. The driver holds the list, as it does for any folder that Spark reads.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    paths = sorted(row.path for row in listed.collect())
    with ThreadPoolExecutor(at_once) as pool:
        lines = pool.map(lambda path: first_line(spark, path), paths)
        return [(path, line) for path, line in zip(paths, lines) if line is not None]


@dataclass(frozen=True)
class BalanceFiles:
    """A folder of balance CSV files, read lazily.

    ``rows`` holds text columns: the head columns, file_name and every year column seen; and
    for a line with a wrong number of fields its text, its fields and those of its header.
    """

    rows: DataFrame

    @property
    def lines(self) -> DataFrame:
        """Lines with the right number of fields."""
        return self.rows.where(F.col(REJECTED).isNull()).drop(REJECTED, "fields", "expected")

    @property
    def rejected(self) -> DataFrame:
        """Lines with a wrong number of fields: file_name, line, fields, expected."""
        return self.rows.where(F.col(REJECTED).isNotNull()).select(
            FILE_COLUMN, F.col(REJECTED).alias("line"), "fields", "expected")

    def stored(self, folder: str) -> BalanceFiles:
        """The same files as a table written to ``folder``, for jobs that read them many times."""
        self.rows.write.parquet(folder)
        return BalanceFiles(self.rows.sparkSession.read.parquet(folder))


def count_fields(line: Column) -> Column:
    """Fields of a CSV line; commas between quotes separate none."""
    return F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", "")) + 1


def read_balance_files(spark: SparkSession, folder: str) -> BalanceFiles:
    """Read a folder of balance CSV files, each by its own header.

    A year that a file lacks is NULL for its lines. A line whose number of fields isn't its
    header's would put values under wrong years, so it goes to ``rejected``, as it stands in
    the file; the loading rules then quarantine lines whose codes are not numbers.
    """
    by_header: dict[str, list[str]] = {}
    for path, header in file_headers(spark, folder):
        if header.startswith(f"{HEAD_COLUMNS[0]},"):
            by_header.setdefault(header, []).append(path)
    if not by_header:
        raise ValueError(f"no balance CSV files under {folder}")
    read = []
    for header, paths in sorted(by_header.items()):
        names = header.split(",")
        rows = (
            spark.read.schema(", ".join(f"`{name}` string" for name in (*names, REJECTED)))
            .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED, enforceSchema=False, **CSV_OPTIONS)
            .option("columnPruning", False)  # else a wrong number of fields passes when few are read
            .csv(sorted(paths))
            .withColumn(FILE_COLUMN, source_name(F.input_file_name()))
        )
        # Spark reads the text of a rejected line only beside another column: an empty piece of the first field.
        line = F.concat(REJECTED, F.substring(F.coalesce(names[0], F.lit("")), 1, 0))
        read.append(rows.withColumns({
            REJECTED: line, "fields": F.when(line.isNotNull(), count_fields(line)),
            "expected": F.when(line.isNotNull(), F.lit(len(names)))}))
    return BalanceFiles(reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), read))


def read_balance_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder of balance CSV files that have the right number of fields."""
    return read_balance_files(spark, folder).lines
