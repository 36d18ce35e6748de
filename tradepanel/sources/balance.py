"""Raw year-per-column balance lines: malformed-line quarantine, typed observations
and validation reports.

A balance line carries three codes (area, commodity, element), four labels and
one text cell per year. The input is any DataFrame of such lines: the stacked
parquet table of raw lines, or CSV files read by :mod:`tradepanel.sources.csv_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS
from tradepanel.functions.parsing import (
    is_code,
    is_missing_marker,
    is_value,
    parse_code,
    year_columns,
)

LINE_KEYS = ("file_name", "line_no")

# Code columns and the label columns that belong to each.
LABELS_OF_CODE = {
    "areacode": ("areaname",),
    "comcode": ("comname",),
    "elecode": ("elename", "eleunit"),
}

OBSERVATION_COLUMNS = (*SERIES_KEYS, "year", "value")


def well_formed(lines: DataFrame) -> DataFrame:
    """Lines whose three codes are all digits once trimmed."""
    return lines.where(is_code("areacode") & is_code("comcode") & is_code("elecode"))


def malformed_reason() -> "F.Column":
    """Name of the first code column that fails, in key order; NULL for a good line."""
    return (
        F.when(~is_code("areacode"), F.lit("areacode"))
        .when(~is_code("comcode"), F.lit("comcode"))
        .when(~is_code("elecode"), F.lit("elecode"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct malformed line, with the code column that fails.

    A line is known by file_name and line_no. Lines read from CSV files carry no number,
    so their codes and labels stand for it.
    """
    labels = [c for code, names in LABELS_OF_CODE.items() for c in (code, *names)]
    keys = LINE_KEYS if "line_no" in lines.columns else ("file_name", *labels)
    return (
        lines.select(*keys, malformed_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(list(keys))
    )


def named_years(lines: DataFrame) -> list[tuple[str, int]]:
    """The year columns of the lines, as (column, year); there must be one."""
    years = year_columns(lines.columns)
    if not years:
        raise ValueError("no year columns (named like Y1992) in the balance lines")
    return years


def cells(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Long form of the good lines: codes, year and the raw text cell (NULL cells dropped).

    ``carried`` are further columns of the lines to keep.

    Year columns are found by name, so files with different year ranges stack
    correctly as long as their columns are named by year.
    """
    years = named_years(lines)
    # Codes are parsed before the explode, once for each line.
    coded = well_formed(lines).select(*[parse_code(c).alias(c) for c in SERIES_KEYS], *carried, *[c for c, _ in years])
    long = coded.select(
        *SERIES_KEYS, *carried,
        F.explode(
            F.array(*[F.struct(F.lit(y).alias("year"), F.col(c).alias("cell")) for c, y in years])
        ).alias("c"),
    )
    return long.select(*SERIES_KEYS, *carried, "c.year", "c.cell").where(F.col("cell").isNotNull())


def load_cells(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Typed values of well-formed lines, one row per cell that holds a number."""
    return cells(lines, carried).where(is_value("cell")).select(
        *SERIES_KEYS, *carried, "year", F.trim("cell").try_cast("double").alias("value"))


def load_numbers(lines: DataFrame) -> DataFrame:
    """Well-formed lines with typed codes and a number or NULL in each year column."""
    return well_formed(lines).select(
        *[parse_code(c).alias(c) for c in SERIES_KEYS],
        *[F.when(is_value(c), F.trim(c).try_cast("double")).alias(c) for c, _ in named_years(lines)])


def load_observations(lines: DataFrame) -> DataFrame:
    """Typed, distinct, non-missing observations of well-formed lines.

    Equal numbers written differently (``40``, ``40.0``, `` 40 ``) parse to the same
    double and count once; repeated lines and overlapping files add nothing.
    Two different values for one series-year stay as two rows.
    """
    return load_cells(lines).distinct()


def value_history(lines: DataFrame) -> DataFrame:
    """Every value a series-year has had, with the time from which and until which it held.

    A value holds from the arrival of the file that gave it until a file gives another one;
    ``valid_to`` is NULL while it holds. Of several lines that arrived at one time the last
    one counts, by file name and line number. One shuffle serves all steps.
    """
    of_cell = Window.partitionBy(*SERIES_KEYS, "year")
    given = of_cell.orderBy("file_time", "file_name", "line_no")
    rows = load_cells(lines, ("file_time", "file_name", "line_no")).withColumn("next_time", F.lead("file_time").over(given))
    rows = rows.where(~F.col("next_time").eqNullSafe(F.col("file_time")))
    rows = rows.withColumn("known", F.lag("value").over(given)).where(~F.col("known").eqNullSafe(F.col("value")))
    return rows.select(*SERIES_KEYS, "year", "value", F.col("file_time").alias("valid_from"),
                       F.lead("file_time").over(given).alias("valid_to"))


def cell_quality(lines: DataFrame) -> DataFrame:
    """Per source file: lines, malformed lines and value, missing and junk cells.

    Each distinct (file_name, line_no) counts once, so a file loaded twice does
    not double its counts.
    """
    years = year_columns(lines.columns)
    distinct_lines = lines.dropDuplicates(list(LINE_KEYS))
    good = is_code("areacode") & is_code("comcode") & is_code("elecode")

    def count_cells(kind) -> F.Column:
        total = sum((F.when(F.col(c).isNotNull() & kind(c), 1).otherwise(0) for c, _ in years), F.lit(0))
        return F.sum(F.when(good, total).otherwise(0)).cast("bigint")

    return distinct_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(good, 0).otherwise(1)).cast("bigint").alias("malformed_lines"),
        count_cells(lambda c: is_value(c)).alias("value_cells"),
        count_cells(lambda c: is_missing_marker(c)).alias("missing_cells"),
        count_cells(lambda c: ~is_value(c) & ~is_missing_marker(c)).alias("junk_cells"),
    )


def label_conflicts(lines: DataFrame) -> DataFrame:
    """Codes whose labels are spelled in two or more ways (trimmed, case kept)."""
    good = well_formed(lines)
    pairs = [
        (code, label)
        for code, labels in LABELS_OF_CODE.items()
        for label in labels
    ]
    long = good.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(label).alias("label_column"),
                    parse_code(code).alias("code"),
                    F.trim(F.col(label)).alias("label"),
                )
                for code, label in pairs
            ])
        ).alias("l")
    ).select("l.*")
    return (
        long.where(F.col("label").isNotNull())
        .groupBy("label_column", "code")
        .agg(F.countDistinct("label").alias("n_spellings"))
        .where(F.col("n_spellings") >= 2)
    )


def duplicate_series_years(observations: DataFrame) -> DataFrame:
    """Series-years that carry two or more distinct values after loading."""
    return (
        observations.groupBy(*SERIES_KEYS, "year")
        .agg(
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )
