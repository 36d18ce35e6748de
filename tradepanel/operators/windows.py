"""Rolling baselines over each series in year order.

A baseline at row t uses the series' rows t-n .. t-1 (lagged) or t-n+1 .. t
(current). Missing values are never skipped: one NULL in the window makes the
baseline NULL. The mean is the plain sum over n in year order; when all values
in the window are equal it is that value exactly, so a flat series never
surges through rounding. The deviation is the population one (divisor n).

Every statistic is built from ``lag`` over one window specification, so Spark
plans a single Window node partitioned by the series key; a series has one
row per axis year, so no window partition can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def _stats(values: list[Column], n: int) -> tuple[Column, Column]:
    """Mean and population deviation of n columns (oldest first); NULL if any is NULL."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    mean = total / F.lit(float(n))
    spread = (values[0] - mean) * (values[0] - mean)
    for v in values[1:]:
        spread = spread + (v - mean) * (v - mean)
    sd = F.sqrt(spread / F.lit(float(n)))
    if n == 1:
        return values[0], F.lit(0.0) * values[0]
    flat = F.least(*values) == F.greatest(*values)
    all_present = F.greatest(*values).isNotNull()
    for v in values:
        all_present = all_present & v.isNotNull()
    mean = F.when(all_present, F.when(flat, values[0]).otherwise(mean))
    sd = F.when(all_present, F.when(flat, F.lit(0.0)).otherwise(sd))
    return mean, sd


def _windowed(df: DataFrame, offsets: range, keys: Sequence[str], value: str,
              order: str, prefix: str) -> tuple[DataFrame, list[str]]:
    w = _window(keys, order)
    names = [f"_{prefix}{i}" for i in offsets]
    cols = [F.lag(value, i).over(w).alias(name) if i > 0 else F.col(value).alias(name)
            for i, name in zip(offsets, names)]
    return df.select("*", *cols), names


def lagged_baseline(panel: DataFrame, n: int = 3, keys: Sequence[str] = SERIES_KEYS,
                    value: str = "value", order: str = "year",
                    mean_name: str = "roll_mean", sd_name: str = "roll_sd") -> DataFrame:
    """Add the mean and population deviation of the n rows just before each row."""
    offsets = range(n, 0, -1)
    df, names = _windowed(panel, offsets, keys, value, order, "lag")
    mean, sd = _stats([F.col(c) for c in names], n)
    return df.withColumns({mean_name: mean, sd_name: sd}).drop(*names)


def lagged_mean(panel: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS,
                value: str = "value", order: str = "year", name: str = "roll_mean") -> DataFrame:
    """Only the lagged mean, for jobs that do not need the deviation."""
    offsets = range(n, 0, -1)
    df, names = _windowed(panel, offsets, keys, value, order, "lag")
    mean, _ = _stats([F.col(c) for c in names], n)
    return df.withColumn(name, mean).drop(*names)


def rolling_stats(panel: DataFrame, n: int = 3, keys: Sequence[str] = SERIES_KEYS,
                  value: str = "value", order: str = "year",
                  mean_name: str = "roll_mean3", sd_name: str = "roll_sd3") -> DataFrame:
    """Unlagged: the mean and population deviation of each row and its n-1 predecessors."""
    offsets = range(n - 1, -1, -1)
    df, names = _windowed(panel, offsets, keys, value, order, "cur")
    mean, sd = _stats([F.col(c) for c in names], n)
    return df.withColumns({mean_name: mean, sd_name: sd}).drop(*names)
