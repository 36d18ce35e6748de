"""Reshaping between long and wide: measure unpivots and year pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: dict[str, str],
                     name: str = "measure", value: str = "amount") -> DataFrame:
    """One row per input row and measure; NULL amounts are kept.

    ``measures`` maps the output measure name to the source column.
    """
    return df.select(
        *ids,
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias(name), F.col(col).cast("double").alias(value))
                for label, col in measures.items()
            ])
        ).alias("_m"),
    ).select(*ids, f"_m.{name}", f"_m.{value}")


def pivot_years(df: DataFrame, ids: Sequence[str], value: str, years: Sequence[int],
                year: str = "year") -> DataFrame:
    """One column per year, ascending, named by the year; absent cells are NULL.

    Years are passed in, so the pivot needs no extra pass to discover them.
    Two rows for one id and year fail the job instead of being merged silently.
    """
    years = sorted(int(y) for y in years)
    grouped = df.groupBy(*ids).pivot(year, years)
    cell = F.when(
        F.count(F.lit(1)) > 1,
        F.raise_error(F.lit("two rows for one key and year in a year pivot")),
    ).otherwise(F.first(value, ignorenulls=True))
    wide = grouped.agg(cell)
    return wide.select(*ids, *[F.col(str(y)) for y in years])
