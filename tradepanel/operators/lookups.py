"""Checks of the lookup tables a study run depends on.

The pair list, the official area list and the classification must each hold
one row per key, and a validity period must not end before it starts. Each
check is one aggregate keyed by the table's key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """table_name, key_text, problem for every key held by two or more rows."""
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return (
        df.groupBy(*keys).count().where(F.col("count") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text.alias("key_text"),
                F.lit("repeated_key").alias("problem"))
    )


def inverted_periods(area_periods: DataFrame, table_name: str = "area_periods") -> DataFrame:
    """Validity rows whose start year is after their end year (both present)."""
    bad: Column = (F.col("start_year").isNotNull() & F.col("end_year").isNotNull()
                   & (F.col("start_year") > F.col("end_year")))
    return area_periods.where(bad).select(
        F.lit(table_name).alias("table_name"), F.col("areacode").cast("string").alias("key_text"),
        F.lit("start_after_end").alias("problem")).distinct()


def lookup_problems(area_periods: DataFrame, area_groups: DataFrame,
                    commodity_pairs: DataFrame) -> DataFrame:
    """Every problem found in the three lookups; no problem, no rows."""
    return (
        repeated_keys(area_periods, "area_periods", ["areacode"])
        .unionByName(repeated_keys(area_groups, "area_groups", ["Code"]))
        .unionByName(repeated_keys(commodity_pairs, "commodity_pairs", ["comcode", "elecode"]))
        .unionByName(inverted_periods(area_periods))
    )
