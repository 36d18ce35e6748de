"""The surge study kept current while balance files arrive.

Raw balance files land in a folder, each file as one parquet file whose
modification time is its arrival time. :func:`balance_stream` reads that folder
as a stream, oldest file first. Every micro-batch of lines goes through
:meth:`StreamingStudy.process_batch`:

1. malformed lines are appended to the quarantine table and observations that
   are not stored yet to the observation table, marked with the batch's number;
2. each output gets what the batch changed, as rows of its own. A new value
   changes the flags of its year and of the years whose baseline holds it, and
   no others. Flags are kept by batch, the latest holds. Curves and counts are
   sums over the batches: what held before a change is subtracted, what holds
   after it is added.

Only the commodities that a batch touches are read, and of these only the
series with a new value are shuffled.

A baseline spans rows of the year axis, so a batch that brings a new year can
move all of them. It starts a new generation: outputs are built anew from the
whole observation table, and readers leave older generations alone. After
``fold_after`` batches a new generation starts too, which keeps reads short.

Progress lives in the stream's checkpoint folder, so a stopped query restarts
where it stopped. A batch that was running when the query stopped is run again
from the start. It finds its own rows in the observation table by their number
and replaces its own part of each output, so that changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradepanel.config import SERIES_KEYS, StudyConfig
from tradepanel.operators import cleaning, curves, sweep, windows
from tradepanel.plans.study import SurgeStudy
from tradepanel.session import shuffle_partitions
from tradepanel.sources import balance, store

SERIES = list(SERIES_KEYS)
FLAGS = ("value", "roll_mean", "roll_sd", "ratio", "sd")


def balance_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_trigger: int = 16, max_file_age: str = "1000000d") -> DataFrame:
    """Raw balance lines from the parquet files of ``landing``, oldest file first.

    A file older than the newest one by more than ``max_file_age`` would be skipped;
    the default is longer than any two file times lie apart.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", max_file_age)
        .parquet(landing)
    )


def replace_batch(df: DataFrame, path: str, generation: int, batch: int) -> None:
    """Write one batch's part of an output in place of an earlier attempt at it."""
    df.write.mode("overwrite").parquet(f"{path}/generation={generation}/batch={batch}")


def changed_baselines(observations: DataFrame, years: Sequence[int], window: int,
                      partitions: int | None = None) -> DataFrame:
    """Panel rows that new observations change, as they are now and as they were.

    ``observations`` holds whole series with a flag ``fresh``. A new value changes its own
    year and the ``window`` years after it; a series without older values is new in every
    year. ``value_before``, ``roll_mean_before`` and ``roll_sd_before`` leave fresh values out.
    """
    panel = cleaning.densify_panel(observations, years, partitions=partitions, marks=["fresh"])
    panel = panel.withColumn("value_before", F.when(~F.col("fresh"), F.col("value")))
    rows = windows.lagged_baseline(panel, window)
    rows = windows.lagged_baseline(rows, window, value="value_before", mean_name="roll_mean_before",
                                   sd_name="roll_sd_before")
    series = Window.partitionBy(*SERIES)
    reach = series.orderBy("year").rowsBetween(-window, Window.currentRow)
    return rows.withColumns({
        "changed": F.coalesce(F.max("fresh").over(reach), F.lit(False)),
        "new_series": F.min("fresh").over(series),
    }).where("changed or new_series").drop("changed", "new_series")


class StreamingStudy:
    """Stored tables of one streaming study under ``state``.

    ``lookups`` is the folder of the lookup tables (pairs, area periods, area
    groups); the raw lines come from the stream only.
    """

    def __init__(self, spark: SparkSession, state: str, lookups: str,
                 config: StudyConfig = StudyConfig(), outputs: Sequence[str] | None = None,
                 fold_after: int = 500):
        self.builders = {"flags": self.flag_rows, "availability": self.availability_counts,
                         "surge_runs": self.run_changes}
        unknown = set(outputs or ()) - set(self.builders)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.spark = spark
        self.state = state.rstrip("/")
        self.config = config
        self.outputs = tuple(self.builders) if outputs is None else tuple(outputs)
        self.fold_after = fold_after
        self.study = SurgeStudy(spark, lookups, config)

    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def clean(self, observations: DataFrame) -> DataFrame:
        return self.study.clean(observations)

    # -- generations ---------------------------------------------------------------
    def generation(self) -> tuple[int | None, list[int]]:
        """Number of the latest complete generation and its year axis."""
        stored = store.read_or_none(self.spark, self.path("generations"))
        latest = None if stored is None else stored.orderBy(F.desc("generation")).first()
        return (latest.generation, list(latest.years)) if latest else (None, [])

    def output(self, name: str) -> DataFrame:
        """All batches of an output's latest generation."""
        return self.spark.read.parquet(self.path(name)).where(F.col("generation") == self.generation()[0])

    # -- one micro-batch ---------------------------------------------------------
    def process_batch(self, lines: DataFrame, batch: int) -> None:
        """Take in the lines of a batch; batches have rising numbers."""
        parts = store.merge_lines(lines, self.path("observations"), self.path("quarantine"), batch)
        if self.outputs:
            self.update_outputs(parts, batch)

    def update_outputs(self, parts: Sequence[int], batch: int) -> None:
        generation, years = self.generation()
        touched = store.read_parts(self.spark, self.path("observations"), parts)
        axis = sorted({*years, *cleaning.year_axis(self.further_years(touched.where(F.col("batch") == batch), years))})
        anew = generation in (None, batch) or axis != years or batch - generation >= self.fold_after
        if anew:
            generation = batch
            observations = self.spark.read.parquet(self.path("observations")).withColumn("fresh", F.lit(True))
        else:
            observations = self.touched_series(touched, batch)
        observations = cleaning.select_commodities(self.clean(observations), self.config.commodities)
        changes = changed_baselines(observations, axis, self.config.window,
                                    shuffle_partitions(self.spark) if anew else None).persist()
        try:
            for name in self.outputs:
                replace_batch(self.builders[name](changes), self.path(name), generation, batch)
        finally:
            changes.unpersist()
        if anew:  # last, so a batch that stopped before this starts the generation again
            self.spark.createDataFrame([(generation, axis)], "generation bigint, years array<int>").coalesce(
                1).write.mode("append").parquet(self.path("generations"))

    def further_years(self, observations: DataFrame, years: Sequence[int]) -> DataFrame:
        """Years of clean observations that are not among ``years``, by commodity and element.

        The pair list may be too large to broadcast. So it is joined last, when each pair and
        year is one row, not one for every area.
        """
        rows = cleaning.exclude_areas(observations.where(~F.col("year").isin(list(years))), self.config.excluded_areas)
        rows = cleaning.apply_validity_period(rows, self.study.tables.area_periods)
        rows = cleaning.filter_years(rows, last=self.config.last_year).select("comcode", "elecode", "year").distinct()
        return cleaning.keep_commodity_elements(rows, self.study.tables.commodity_pairs)

    @staticmethod
    def touched_series(observations: DataFrame, batch: int) -> DataFrame:
        """All stored observations of the series to which a batch brought one."""
        fresh = F.col("batch") == batch
        series = observations.where(fresh).select(*SERIES).distinct()
        return observations.withColumn("fresh", fresh).join(series, SERIES, "left_semi")

    # -- what a batch adds to each output --------------------------------------------
    def flag_rows(self, changes: DataFrame) -> DataFrame:
        return self.study.with_headline_flags(changes).select(*SERIES, "year", *FLAGS)

    def availability_counts(self, changes: DataFrame) -> DataFrame:
        """New values per area and year."""
        rows = changes.where(F.col("fresh") & (F.col("year") >= self.config.availability_from))
        return rows.groupBy("areacode", "year").agg(F.count(F.lit(1)).alias("n_series"))

    def run_changes(self, changes: DataFrame) -> DataFrame:
        """Judged rows per area and run of surging rules: those of now less those of before."""
        grid, keys = self.study.ratio_grid, ["areacode", "surge_start", "surge_stop"]
        before = changes.select("areacode", *(F.col(f"{c}_before").alias(c) for c in ("value", "roll_mean", "roll_sd")))
        now, then = (curves.run_counts(sweep.surge_ranges(rows, grid), ["areacode"]) for rows in (changes, before))
        both = now.unionByName(then.withColumn("n", -F.col("n")))
        return both.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")

    # -- running -----------------------------------------------------------------
    def start(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        """Process every file available now, then stop; a later start resumes."""
        return (
            lines.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    # -- results -----------------------------------------------------------------
    def observations(self) -> DataFrame:
        return self.spark.read.parquet(self.path("observations")).select(
            *balance.OBSERVATION_COLUMNS)

    def flags(self) -> DataFrame:
        """Headline flags of every panel row, as the latest batch that changed it left them."""
        latest = self.output("flags").groupBy(*SERIES, "year").agg(
            F.max_by(F.struct(*FLAGS), "batch").alias("row"))
        return latest.select(*SERIES, "year", "row.*")

    def availability(self) -> DataFrame:
        """Series with data per area of interest and year."""
        counts = self.output("availability").groupBy("areacode", "year").agg(F.sum("n_series").alias("n_series"))
        areas = self.study.study_areas.select("areacode")
        names = self.study.tables.area_periods.select("areacode", F.col("country").alias("areaname"))
        return (counts.join(F.broadcast(areas), "areacode", "left_semi")
                .join(F.broadcast(names), "areacode", "left")
                .select("areacode", "areaname", "year", "n_series"))

    def frequency_by_group(self) -> DataFrame:
        """Share of judged rows that surge, per group and ratio rule."""
        runs = self.output("surge_runs").groupBy("areacode", "surge_start", "surge_stop").agg(F.sum("n").alias("n"))
        grouped = runs.where("n <> 0").join(F.broadcast(self.study.members()), "areacode").groupBy(
            "group_name", "surge_start", "surge_stop").agg(F.sum("n").alias("n"))
        return curves.curve_from_runs(grouped, ["group_name"], self.study.ratio_grid)
