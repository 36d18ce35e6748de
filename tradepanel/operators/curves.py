"""Surge frequency curves: surges and judged rows for every rule of a grid.

Each judged row contributes +1 at the start and -1 at the end of its run of
surging rule indexes. Rows are first counted per (keys, run) – a combiner-side
aggregate that shrinks the data to at most rules^2 rows per key – then turned
into events, summed per (keys, rule index), and accumulated over the index with
a small window. Nothing grows with rows x rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions.rules import RuleGrid


def run_counts(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Judged rows per key and surge run: keys, surge_start, surge_stop, n."""
    return ranges.groupBy(*keys, "surge_start", "surge_stop").agg(F.count(F.lit(1)).alias("n"))


def curve_from_runs(runs: DataFrame, keys: Sequence[str], grid: RuleGrid,
                    cells: DataFrame | None = None) -> DataFrame:
    """keys, rule, family, multiplier, surges, eligible for every key with a judged row.

    ``cells`` (distinct, non-NULL keys) widens the output to every listed key:
    a key with no judged row gets every rule with surges and eligible 0.
    """
    keys = list(keys)
    n_rules = grid.size
    eligible = runs.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("eligible"))
    if cells is not None:
        eligible = cells.select(*keys).join(eligible, keys, "left").select(
            *keys, F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"))
    events = runs.where(F.col("surge_start") < F.col("surge_stop")).select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("surge_start").alias("rule_index"), F.col("n").alias("delta")),
                F.struct(F.col("surge_stop").alias("rule_index"), (-F.col("n")).alias("delta")),
            )
        ).alias("e"),
    ).select(*keys, "e.rule_index", "e.delta").where(F.col("rule_index") < n_rules)
    deltas = events.groupBy(*keys, "rule_index").agg(F.sum("delta").alias("delta"))
    grid_rows = eligible.withColumn(
        "rule_index", F.explode(F.sequence(F.lit(0), F.lit(n_rules - 1)))
    )
    # Null-safe join: a key column may hold NULL (for example an unlabelled period).
    cond = [grid_rows[k].eqNullSafe(deltas[k]) for k in keys] + [
        grid_rows["rule_index"] == deltas["rule_index"]
    ]
    dense = grid_rows.join(deltas, cond, "left").select(
        *[grid_rows[k] for k in keys], grid_rows["rule_index"], "eligible",
        F.coalesce(deltas["delta"], F.lit(0)).alias("delta"),
    )
    w = Window.partitionBy(*keys).orderBy("rule_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = dense.withColumn("surges", F.sum("delta").over(w).cast("bigint")).drop("delta")
    rules = F.broadcast(grid.frame(runs.sparkSession))
    return curve.join(rules, "rule_index").select(
        *keys, "rule", "family", "multiplier", "surges", "eligible",
        (F.col("surges") / F.col("eligible")).alias("frequency"),
    )
