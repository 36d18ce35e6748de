"""Intervals of group frequencies against resampling with another generator."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tradepanel.plans import quantity
from tradepanel.plans.study import SurgeStudy


def test_interval_ends_cut_off_two_and_a_half_percent(spark, small):
    got = quantity.surge_frequency_intervals_by_group(spark, small).collect()
    study = SurgeStudy(spark, small)
    counts = study.headline_flags.join(study.members(), "areacode").groupBy("group_name", "areacode").agg(
        F.sum("ratio").alias("surges"), F.count("ratio").alias("eligible")).where("eligible > 0").collect()
    assert {r.group_name for r in got} == {r.group_name for r in counts}
    generator = np.random.default_rng(7)
    for r in got:
        areas = np.array([(c.surges, c.eligible) for c in counts if c.group_name == r.group_name])
        assert (r.areas, r.surges, r.eligible) == (len(areas), *areas.sum(axis=0))
        assert r.frequency == r.surges / r.eligible
        surges, eligible = areas[generator.integers(len(areas), size=(100_000, len(areas)))].sum(axis=1).T
        drawn = surges / eligible
        assert np.mean(drawn < r.low) <= 0.035 and np.mean(drawn <= r.low) >= 0.015
        assert np.mean(drawn < r.high) <= 0.985 and np.mean(drawn <= r.high) >= 0.965
