"""The quantity surge study over one data folder, step by step.

:class:`SurgeStudy` holds the lazily built stages every report starts from:
observations, cleaned observations, the year axis, the dense panel, baselines,
flags and group membership. Cleaned observations of the study's commodities are
checkpointed to the shared checkpoint folder once, so a lost executor recomputes
from the checkpoint rather than from the raw files. The year axis spans all
commodities; it is observed during the same pass over the raw cells.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS, StudyConfig
from tradepanel.functions.rules import DEVIATION, RATIO, RuleGrid, surge_flag, threshold
from tradepanel.operators import cleaning, groups, periods, sweep, windows
from tradepanel.session import checkpoint_root, shuffle_partitions
from tradepanel.sources import balance
from tradepanel.sources.tables import StudyTables

# Observations that one task of the panel takes at most, on average.
ROWS_OF_A_TASK = 500_000


class SurgeStudy:
    """Stages of the study for one folder of tables and one configuration."""

    def __init__(self, spark: SparkSession, folder: str, config: StudyConfig = StudyConfig(),
                 tables: StudyTables | None = None, observations: DataFrame | None = None):
        """``observations`` replaces loading from the raw lines."""
        self.spark = spark
        self.folder = folder
        self.config = config
        self.tables = tables or StudyTables(spark, folder)
        self._observations = observations
        self._years: list[int] | None = None
        self._rows = 0

    # -- loading -----------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return self.tables.balance_rows

    @cached_property
    def observations(self) -> DataFrame:
        if self._observations is not None:
            return self._observations
        return balance.load_observations(self.lines)

    @cached_property
    def quarantine(self) -> DataFrame:
        return balance.malformed_lines(self.lines)

    # -- cleaning ----------------------------------------------------------------
    def clean(self, observations: DataFrame) -> DataFrame:
        """Observations left after pairs, exclusions, validity and the year cap."""
        return cleaning.clean_observations(
            observations, self.tables.commodity_pairs, self.tables.area_periods, self.config)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Clean observations of the study's commodities.

        The cells of all commodities stream by once: their years are noted on the way, and
        only the study's commodities go on to the shuffle that makes them distinct.
        """
        cells = balance.load_cells(self.lines) if self._observations is None else self._observations
        seen, kept = Observation("years"), Observation("rows")
        watched = self.clean(cells).observe(seen, F.collect_set("year").alias("years"))
        chosen = cleaning.select_commodities(watched, self.config.commodities).observe(kept, F.count(F.lit(1)).alias("rows"))
        checkpoint_root(self.spark)
        cleaned = (chosen.distinct() if self._observations is None else chosen).checkpoint(eager=True)
        self._years = sorted(seen.get["years"] or [])
        self._rows = kept.get["rows"]
        return cleaned

    @property
    def years(self) -> list[int]:
        """The year axis: every year left after cleaning, over all commodities."""
        if self._years is None:
            self.cleaned
        return list(self._years)

    @cached_property
    def panel(self) -> DataFrame:
        return cleaning.densify_panel(self.cleaned, self.years, partitions=self.panel_partitions)

    @property
    def panel_partitions(self) -> int:
        """Enough for every core, and more as the observations grow, so that no task does."""
        self.cleaned
        return max(shuffle_partitions(self.spark), math.ceil(self._rows / ROWS_OF_A_TASK))

    @cached_property
    def periods(self) -> DataFrame:
        return periods.year_periods(
            self.panel.sparkSession.createDataFrame([(y,) for y in self.years], "year int"),
            self.config.period_size, self.config.period_start,
        )

    # -- baselines and flags -----------------------------------------------------
    @cached_property
    def baselines(self) -> DataFrame:
        return windows.lagged_baseline(self.panel, self.config.window)

    @property
    def ratio_grid(self) -> RuleGrid:
        c = self.config
        return RuleGrid(RATIO, c.rule_start, c.rule_stop, c.rule_step)

    @property
    def deviation_grid(self) -> RuleGrid:
        c = self.config
        return RuleGrid(DEVIATION, c.rule_start, c.rule_stop, c.rule_step)

    def flags(self, grid: RuleGrid | None = None) -> DataFrame:
        """One row per baseline row and rule of the grid (201 ratio rules by default)."""
        return sweep.sweep_rules(self.baselines, grid or self.ratio_grid)

    def ranges(self, grid: RuleGrid | None = None) -> DataFrame:
        """Judged baseline rows with their run of surging rule indexes."""
        return sweep.surge_ranges(self.baselines, grid or self.ratio_grid)

    @cached_property
    def headline_flags(self) -> DataFrame:
        """Each baseline row flagged under mean*1.3 (ratio) and mean+SD*1 (sd)."""
        return self.with_headline_flags(self.baselines)

    def with_headline_flags(self, baselines: DataFrame) -> DataFrame:
        return baselines.withColumns({
            "ratio": surge_flag("value", threshold(RATIO, self.config.headline_ratio)),
            "sd": surge_flag("value", threshold(DEVIATION, self.config.headline_sd)),
        })

    # -- groups ------------------------------------------------------------------
    @cached_property
    def membership(self) -> DataFrame:
        return groups.group_membership(self.tables.area_groups)

    def members(self, schemes=None) -> DataFrame:
        return groups.members(self.membership, schemes or self.config.curve_schemes)

    @cached_property
    def study_areas(self) -> DataFrame:
        return groups.study_areas(self.tables.area_groups)

    # -- dimensions --------------------------------------------------------------
    @cached_property
    def area_dimension(self) -> DataFrame:
        areas = self.panel.select("areacode").distinct()
        names = self.tables.area_periods.select("areacode", F.col("country").alias("areaname"))
        return areas.join(F.broadcast(names), "areacode", "left")

    @cached_property
    def commodity_dimension(self) -> DataFrame:
        """Commodity/element pairs of the panel with labels the raw lines carry."""
        pairs = self.panel.select("comcode", "elecode").distinct()
        good = balance.well_formed(self.lines)
        labels = good.select(
            F.trim("comcode").try_cast("int").alias("comcode"),
            F.trim("elecode").try_cast("int").alias("elecode"),
            F.trim("comname").alias("comname"),
            F.trim("elename").alias("elename"),
            F.trim("eleunit").alias("eleunit"),
        ).join(pairs, ["comcode", "elecode"], "left_semi")
        named = labels.groupBy("comcode", "elecode").agg(
            F.min("comname").alias("comname"),
            F.min("elename").alias("elename"),
            F.min("eleunit").alias("eleunit"),
        )
        return pairs.join(named, ["comcode", "elecode"], "left")

    @cached_property
    def commodity_names(self) -> DataFrame:
        """One label per commodity code (the smallest spelling among its elements)."""
        return self.commodity_dimension.groupBy("comcode").agg(F.min("comname").alias("comname"))

    def with_labels(self, report: DataFrame) -> DataFrame:
        """Add the names of a report's codes, by the code columns that it has.

        areacode gives areaname (NULL for an unofficial area); comcode with elecode gives
        comname, elename and eleunit, comcode alone comname. No row is lost or repeated.
        """
        if "areacode" in report.columns:
            names = self.tables.area_periods.select("areacode", F.col("country").alias("areaname"))
            report = report.join(F.broadcast(names), "areacode", "left")
        if {"comcode", "elecode"} <= set(report.columns):
            return report.join(self.commodity_dimension, ["comcode", "elecode"], "left")
        if "comcode" in report.columns:
            return report.join(self.commodity_names, "comcode", "left")
        return report

    def with_periods(self, df: DataFrame) -> DataFrame:
        return periods.add_periods(df, self.periods)


SERIES = list(SERIES_KEYS)
