"""From loaded observations to the dense country-commodity yearly panel.

Order matters: the pair list, the area exclusions, the validity periods and the
year cap decide which observations survive; the year axis is fixed from all of
them; only then are the series narrowed to the study commodities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS, StudyConfig


def keep_commodity_elements(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep rows whose (comcode, elecode) is listed.

    A semi-join never fans out on repeated pairs. The pair list grows with the
    commodities, so the planner decides from its size whether to broadcast it.
    """
    keys = pairs.select("comcode", "elecode").where(
        F.col("comcode").isNotNull() & F.col("elecode").isNotNull()
    )
    return df.join(keys, ["comcode", "elecode"], "left_semi")


def exclude_areas(df: DataFrame, codes: Sequence[int], column: str = "areacode") -> DataFrame:
    """Remove the listed areas; a NULL code is kept."""
    if not codes:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(codes)))


def select_commodities(df: DataFrame, codes: Sequence[int] | None,
                       code: F.Column | None = None) -> DataFrame:
    """Keep the listed commodities (None keeps all); ``code`` is the integer code if not comcode."""
    if codes is None:
        return df
    return df.where((F.col("comcode") if code is None else code).isin(list(codes)))


def filter_years(df: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Inclusive year bounds; None leaves a side open."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("year") >= first)
    if last is not None:
        cond = cond & (F.col("year") <= last)
    return df.where(cond)


def validity_bounds(area_periods: DataFrame) -> DataFrame:
    """areacode, start_year, end_year: the fixed-size official area list."""
    return area_periods.select("areacode", "start_year", "end_year")


def with_validity(df: DataFrame, area_periods: DataFrame) -> DataFrame:
    """Attach each area's bounds; the area list has a fixed size, so it is broadcast."""
    return df.join(F.broadcast(validity_bounds(area_periods)), "areacode", "left")


def outside_validity() -> F.Column:
    """'before_start', 'after_end', or NULL when the year is inside (NULL bounds are open)."""
    return (
        F.when(F.col("start_year").isNotNull() & (F.col("year") < F.col("start_year")), "before_start")
        .when(F.col("end_year").isNotNull() & (F.col("year") > F.col("end_year")), "after_end")
    )


def apply_validity_period(df: DataFrame, area_periods: DataFrame) -> DataFrame:
    """Remove observations dated before an area existed or after it ended.

    Areas absent from the official list have no limit.
    """
    return (
        with_validity(df, area_periods)
        .where(outside_validity().isNull())
        .drop("start_year", "end_year")
    )


def masked_observations(observations: DataFrame, area_periods: DataFrame) -> DataFrame:
    """The observations the validity periods remove, with the side they fall on."""
    return (
        with_validity(observations, area_periods)
        .withColumn("side", outside_validity())
        .where(F.col("side").isNotNull())
        .drop("start_year", "end_year")
    )


def clean_observations(observations: DataFrame, pairs: DataFrame, area_periods: DataFrame,
                       config: StudyConfig = StudyConfig()) -> DataFrame:
    """Observations that survive pairs, exclusions, validity periods and the year cap."""
    kept = keep_commodity_elements(observations, pairs)
    kept = exclude_areas(kept, config.excluded_areas)
    kept = apply_validity_period(kept, area_periods)
    return filter_years(kept, last=config.last_year)


def year_axis(df: DataFrame) -> list[int]:
    """Distinct years present, ascending. Years are a calendar-bounded list."""
    return sorted(r[0] for r in df.select("year").distinct().collect() if r[0] is not None)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: the keys that would break a pivot or the panel."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def densify_panel(observations: DataFrame, years: Sequence[int],
                  keys: Sequence[str] = SERIES_KEYS, partitions: int | None = None,
                  marks: Sequence[str] = ()) -> DataFrame:
    """One row per series and axis year; value is the observation, else NULL.

    ``marks`` are further columns of the observations to carry along, NULL without one.

    One shuffle groups each series' observations (at most one per axis year, a
    bounded list) into a year-to-value map; the axis is then expanded locally.
    A series-year with two different values fails the job, naming the keys.
    Downstream windows partition by the same keys and reuse this shuffle.
    """
    keys = list(keys)
    if partitions:
        # Hash partitioning by the series key with an explicit count: the groupBy
        # below reuses it (one shuffle), and adaptive execution keeps the count.
        observations = observations.repartition(partitions, *keys)
    grouped = observations.groupBy(*keys).agg(
        F.collect_list(F.struct("year", F.struct(F.col("value").cast("double").alias("value"), *marks).alias("cell"))).alias("entries")
    )
    years_seen = F.col("entries.year")
    conflict_years = F.array_distinct(
        F.filter(years_seen, lambda y: F.size(F.array_remove(years_seen, y)) < F.size(years_seen) - 1)
    )
    message = F.concat(
        F.lit("conflicting values for series-year "),
        F.concat_ws("/", *[F.col(k).cast("string") for k in keys]),
        F.lit(" in years "),
        F.array_join(conflict_years.cast("array<string>"), ","),
    )
    by_year = F.when(
        F.size(F.array_distinct(years_seen)) < F.size(years_seen), F.raise_error(message)
    ).otherwise(F.map_from_entries("entries"))
    axis = F.array(*[F.lit(int(y)) for y in years]) if years else F.array().cast("array<int>")
    # Values aligned with the axis, built once per series before the expansion.
    aligned = F.transform(axis, lambda y: F.struct(
        y.alias("year"), F.try_element_at(F.col("by_year"), y).alias("at")))
    return (
        grouped.select(*keys, by_year.alias("by_year"))
        .select(*keys, F.explode(aligned).alias("cell"))
        .select(*keys, "cell.year", "cell.at.value", *(f"cell.at.{mark}" for mark in marks))
    )
