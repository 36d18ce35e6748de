"""Applying surge rules to baseline rows.

:func:`apply_rule` and :func:`apply_rules` take rules of any form. There are two ways
to apply a grid of rules:

* :func:`sweep_rules` writes one flag row per baseline row and rule. It is the
  detailed report, and its output is as large as it says (rows x rules).
* :func:`surge_ranges` finds, per row, the contiguous run of rule indexes under
  which the row surges. Within a family the threshold moves monotonically with
  the multiplier (floating-point multiplication and addition are monotone), so
  the surging rules always form one run. A binary search of ceil(log2(rules))
  exact comparisons finds it, with the very same double arithmetic as the flag
  itself. Aggregates over rules then need one event pair per row instead of one
  row per rule (see :mod:`tradepanel.operators.curves`).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.functions.rules import RuleGrid, surge_flag


def apply_rule(baselines: DataFrame, name: str, limit: Column) -> DataFrame:
    """Add threshold, three-valued surge flag and the rule name for one rule."""
    return baselines.withColumns({
        "rule": F.lit(name),
        "threshold": limit,
    }).withColumn("surge", surge_flag("value", F.col("threshold")))


def apply_rules(baselines: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """One row per baseline row and named rule: rule, threshold and surge flag.

    A rule is any threshold over the row's columns, as a column or as SQL text. Rows are
    multiplied once for all rules, so the baselines below are computed once.
    """
    each = [F.struct(F.lit(name).alias("rule"), (F.expr(limit) if isinstance(limit, str) else limit).cast("double").alias("threshold"))
            for name, limit in rules.items()]
    rows = baselines.withColumn("applied", F.explode(F.array(*each)))
    rows = rows.withColumns({"rule": F.col("applied.rule"), "threshold": F.col("applied.threshold")}).drop("applied")
    return rows.withColumn("surge", surge_flag("value", F.col("threshold")))


def sweep_rules(baselines: DataFrame, grid: RuleGrid) -> DataFrame:
    """One row per baseline row and rule: rule, threshold and surge flag.

    The rule index is generated per row and the 201-row rule table (a parameter,
    not data) is joined by index through a broadcast hash join.
    """
    spark = baselines.sparkSession
    rules = F.broadcast(grid.frame(spark).select("rule_index", "rule"))
    expanded = baselines.withColumn(
        "rule_index", F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1)))
    )
    flagged = expanded.withColumn("threshold", grid.threshold(F.col("rule_index")))
    flagged = flagged.withColumn("surge", surge_flag("value", F.col("threshold")))
    return flagged.join(rules, "rule_index").drop("rule_index")


def judged(baselines: DataFrame, grid: RuleGrid) -> Column:
    """True where every rule of the grid gives a non-NULL flag."""
    return F.col("value").isNotNull() & grid.threshold(F.lit(0)).isNotNull()


def surge_ranges(baselines: DataFrame, grid: RuleGrid) -> DataFrame:
    """Judged rows with the run [surge_start, surge_stop) of rule indexes that flag them.

    Rows whose flag is NULL under the grid (no value or no baseline) are dropped.
    An empty run has surge_start == surge_stop.
    """
    n = grid.size
    value = F.col("value")

    def flag(index: Column) -> Column:
        return value > grid.threshold(index)

    df = baselines.where(judged(baselines, grid))
    df = df.withColumns({"_first": flag(F.lit(0)), "_last": flag(F.lit(n - 1))})
    # Binary search for the first index whose flag differs from the flag at 0,
    # known to lie in [1, n-1] when the two ends differ. One higher-order fold
    # keeps the expression small: ceil(log2(n)) steps, each one comparison.
    steps = max(1, math.ceil(math.log2(max(n, 2))))

    def narrow(acc: Column, _: Column) -> Column:
        mid = ((acc["lo"] + acc["hi"]) / 2).cast("int")
        differs = flag(mid) != F.col("_first")
        return F.struct(
            F.when(differs, acc["lo"]).otherwise(mid + 1).alias("lo"),
            F.when(differs, mid).otherwise(acc["hi"]).alias("hi"),
        )

    start_bounds = F.struct(F.lit(1).alias("lo"), F.lit(max(n - 1, 1)).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start_bounds, narrow)
    df = df.withColumn("_found", found)
    boundary = F.least(F.col("_found.lo"), F.col("_found.hi"))
    same = F.col("_first") == F.col("_last")
    start = F.when(same | F.col("_first"), F.lit(0)).otherwise(boundary)
    stop = (
        F.when(same, F.when(F.col("_first"), F.lit(n)).otherwise(F.lit(0)))
        .when(F.col("_first"), boundary)
        .otherwise(F.lit(n))
    )
    return df.withColumns({"surge_start": start, "surge_stop": stop}).drop(
        "_first", "_last", "_found"
    )
