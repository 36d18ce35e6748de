"""Baselines and surge rules on small invented series, and the rule sweep
shortcut against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tradepanel.functions.rules import DEVIATION, RATIO, RuleGrid, parse_rule_name
from tradepanel.operators import curves, sweep, windows

PANEL = "areacode int, comcode int, elecode int, year int, value double"


def panel(spark, series):
    rows = [(a, 15, 61, 1990 + i, v) for a, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PANEL)


def test_lagged_baseline_needs_three_earlier_values(spark):
    df = windows.lagged_baseline(panel(spark, {1: [10.0, 20.0, None, 30.0, 40.0, 50.0, 60.0]}))
    got = {r.year: (r.roll_mean, r.roll_sd) for r in df.collect()}
    assert got[1992] == (None, None)
    assert got[1993] == (None, None)
    assert got[1995] == (None, None)
    mean, sd = got[1996]
    assert mean == 40.0 and abs(sd - (200 / 3) ** 0.5) < 1e-12


def test_flat_series_never_surges_through_rounding(spark):
    df = windows.lagged_baseline(panel(spark, {1: [0.7] * 6}))
    flags = sweep.sweep_rules(df, RuleGrid(RATIO))
    judged = flags.where(F.col("surge").isNotNull())
    assert judged.where(F.col("roll_mean") != 0.7).count() == 0
    assert judged.where(F.col("surge") == 1).count() == 0
    assert judged.count() == 3 * 201


def test_positive_after_three_zeros_surges_under_every_rule(spark):
    df = windows.lagged_baseline(panel(spark, {1: [0.0, 0.0, 0.0, 5.0]}))
    flags = sweep.sweep_rules(df, RuleGrid(RATIO)).where(F.col("year") == 1993)
    assert flags.where(F.col("surge") == 1).count() == 201


def test_values_are_compared_with_the_unrounded_multiplier(spark):
    """1 + 14 * 0.01 is a little more than 1.14, so 95 is no surge over a mean of 83 1/3."""
    df = windows.lagged_baseline(panel(spark, {1: [82.0, 83.0, 85.0, 95.0]}))
    grid = RuleGrid(RATIO)
    flag = sweep.sweep_rules(df, grid).where("year = 1993 and rule = 'mean*1.14'").first()
    assert flag.surge == 0
    curve = curves.curve_from_runs(curves.run_counts(sweep.surge_ranges(df, grid), ["areacode"]), ["areacode"], grid)
    row = curve.where("rule = 'mean*1.14'").first()
    assert (row.multiplier, row.surges, row.eligible) == (1.14, 0, 1)


def brute_force_curve(rows, grid):
    out = {}
    for i in range(grid.size):
        k = grid.multiplier(i)
        surges = eligible = 0
        for value, mean, sd in rows:
            if value is None or mean is None or sd is None:
                continue
            limit = mean * k if grid.family == RATIO else mean + sd * k
            eligible += 1
            surges += value > limit
        if eligible:
            out[i] = (surges, eligible)
    return out


def test_curve_from_surge_runs_equals_brute_force(spark):
    rng = random.Random(7)
    series = {}
    for area in range(1, 13):
        values = []
        for _ in range(12):
            roll = rng.random()
            values.append(None if roll < 0.1 else 0.0 if roll < 0.2 else round(rng.uniform(1, 9), 1))
        series[area] = values
    base = windows.lagged_baseline(panel(spark, series))
    rows = [(r.value, r.roll_mean, r.roll_sd) for r in base.collect()]
    for family in (RATIO, DEVIATION):
        grid = RuleGrid(family)
        runs = curves.run_counts(sweep.surge_ranges(base, grid), ["comcode"])
        curve = curves.curve_from_runs(runs, ["comcode"], grid).collect()
        got = {grid_index(grid, r.multiplier): (r.surges, r.eligible) for r in curve}
        assert got == brute_force_curve(rows, grid)


def grid_index(grid, multiplier):
    return min(range(grid.size), key=lambda i: abs(grid.multiplier(i) - multiplier))


def test_own_rules_equal_each_rule_alone(spark):
    """Rules of any form, some of which don't grow with a multiplier, over one window."""
    rng = random.Random(9)
    baselines = windows.lagged_baseline(panel(spark, {area: [rng.choice([None, 1.0, 2.0, 5.0, 8.0]) for _ in range(25)] for area in range(20)}))
    rules = {
        "zigzag": "roll_mean * (1 + abs(sin(year)))",
        "late only": F.when(F.col("year") > 2000, F.col("roll_mean") - F.col("roll_sd")),
        "fixed": "4",
    }
    together = sweep.apply_rules(baselines, rules)
    columns = [*baselines.columns, "rule", "threshold", "surge"]
    alone = [sweep.apply_rule(baselines, name, (F.expr(limit) if isinstance(limit, str) else limit).cast("double")) for name, limit in rules.items()]
    want = [row for one in alone for row in one.select(*columns).collect()]
    assert len(want) == 20 * 25 * 3 and {row.surge for row in want} == {0, 1, None}
    assert sorted(map(repr, together.select(*columns).collect())) == sorted(map(repr, want))
    assert together._jdf.queryExecution().executedPlan().toString().count("Window [") == 1


def test_rule_names_are_read_back(spark):
    family, multiplier = parse_rule_name("rule")
    rows = spark.createDataFrame([("mean*1.07",), ("mean+SD*2",), ("my*own*rule",)], "rule string")
    assert [tuple(row) for row in rows.select(family, multiplier).collect()] == [("mean", 1.07), ("mean+SD", 2.0), ("my*own", None)]
