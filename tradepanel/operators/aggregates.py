"""Counting surges: per series, per group, per period, per commodity.

Conventions shared by every report: a row is *eligible* (judged) when its flag
is not NULL; a sum of flags counts NULL as 0; a frequency is total surges over
total eligible rows, never a mean of ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surges_sum(flag: str = "surge") -> F.Column:
    return F.coalesce(F.sum(flag), F.lit(0)).cast("bigint")


def eligible_count(flag: str = "surge") -> F.Column:
    return F.count(flag).cast("bigint")


def frequency() -> F.Column:
    return F.col("surges") / F.col("eligible")


def surge_counts(flags: DataFrame, keys: Sequence[str], flag: str = "surge") -> DataFrame:
    """keys, surges, eligible over any grouping of flag rows."""
    return flags.groupBy(*keys).agg(
        surges_sum(flag).alias("surges"), eligible_count(flag).alias("eligible")
    )


def frequency_table(flags: DataFrame, keys: Sequence[str], flag: str = "surge") -> DataFrame:
    """keys, surges, eligible, frequency for the cells with at least one eligible row."""
    return (
        surge_counts(flags, keys, flag)
        .where(F.col("eligible") > 0)
        .withColumn("frequency", frequency())
    )


def group_counts(flags: DataFrame, members: DataFrame, keys: Sequence[str],
                 flag: str = "surge") -> DataFrame:
    """Surges and eligible rows per group and keys.

    Flags are first reduced to area x keys (map-side combined), and only that
    small table meets the broadcast membership list.
    """
    per_area = surge_counts(flags, ["areacode", *keys], flag)
    joined = per_area.join(F.broadcast(members), "areacode")
    return joined.groupBy("group_name", *keys).agg(
        F.sum("surges").cast("bigint").alias("surges"),
        F.sum("eligible").cast("bigint").alias("eligible"),
    )
