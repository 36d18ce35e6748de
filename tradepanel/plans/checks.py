"""Validation jobs over the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import lookups
from tradepanel.sources.tables import StudyTables


def lookup_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the three lookups and validity periods that end before they start."""
    t = StudyTables(spark, folder)
    return lookups.lookup_problems(t.area_periods, t.area_groups, t.commodity_pairs)
