"""Jobs of the quantity surge study, one function per report.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame. Jobs that the study writes as files also write them, under a new
folder beneath the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.config import SERIES_KEYS, StudyConfig
from tradepanel.functions.rules import DEVIATION, RATIO, RuleGrid, parse_rule_name, surge_flag, threshold
from tradepanel.operators import aggregates, cleaning, curves, groups, reshape, sweep, windows
from tradepanel.plans.study import SurgeStudy
from tradepanel.session import fresh_folder
from tradepanel.sources import balance, csv_files, reports, store

SERIES = list(SERIES_KEYS)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report(df: DataFrame, name: str, run_date: str | None = None, na: str = "NA",
            order: Sequence[str] = (), stored: bool = True) -> DataFrame:
    """Write a report as CSV under a new reports folder and return its rows.

    They are stored as a table first, which the CSV and the caller then read. Without
    ``stored`` both compute them: cheaper where a row is one flag, not a sum of many.
    ``order`` sorts the CSV, rows of one key by rule.
    """
    out = fresh_folder(df.sparkSession, "reports")
    table = _write_table(df, f"{out}/tables/{name}") if stored else df
    rows = reports.sort_report(table, *order, *parse_rule_name("rule")) if order else table
    reports.write_report_csv(rows, out, name, run_date=run_date, na=na)
    return table


# -- loading and validation of the raw lines --------------------------------------

def load_balance_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, distinct observations; malformed lines go to a quarantine table.

    Both tables are written under a new folder: ``observations`` and ``quarantine``.
    """
    study = SurgeStudy(spark, folder)
    out = fresh_folder(spark, "observations")
    study.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return _write_table(study.observations, f"{out}/observations")


def balance_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw lines as one CSV file per source file, then load that folder.

    Each file keeps its own header (only the years it carries), and the folder is
    read header by header, so the observations equal those of the raw table.
    """
    study = SurgeStudy(spark, folder)
    out = csv_files.write_balance_csv(study.lines, fresh_folder(spark, "balance-csv"))
    return balance.load_observations(csv_files.read_balance_csv(spark, out))


def load_balance_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Load a folder of balance CSV files; returns its rejected lines.

    Written under a new folder: ``observations`` of the good lines, ``quarantine`` for lines
    with a malformed code, and ``rejected`` for lines with a wrong number of fields. The
    result has a row for each file and text, with how many lines of the file read so.
    """
    files, out = csv_files.read_balance_files(spark, csv_folder), fresh_folder(spark, "balance-load")
    rejected = _write_table(files.rejected, f"{out}/rejected")
    balance.malformed_lines(files.lines).write.parquet(f"{out}/quarantine")
    balance.load_observations(files.lines).write.parquet(f"{out}/observations")
    return rejected.groupBy("file_name", "line", "fields", "expected").agg(F.count(F.lit(1)).alias("lines"))


# Files that arrive at or after this time form the new batch of the merge job.
MERGE_CUT = "2017-06-01 00:00:00"


def observations_incremental_merge(spark: SparkSession, folder: str, cut: str = MERGE_CUT
                                   ) -> DataFrame:
    """Store the observations of files before ``cut``, then merge the later files in.

    The merge is run twice to show that it is idempotent; the stored table after
    it equals the load of the whole table.
    """
    lines = SurgeStudy(spark, folder).lines
    arrived = F.col("file_time") < F.to_timestamp(F.lit(cut))
    out = fresh_folder(spark, "observation-store")
    observations, quarantine = f"{out}/observations", f"{out}/quarantine"
    store.merge_lines(lines.where(arrived), observations, quarantine)
    for _ in range(2):
        store.merge_lines(lines.where(~arrived), observations, quarantine, batch=1)
    return spark.read.parquet(observations).select(*balance.OBSERVATION_COLUMNS)


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of each series-year with the time it held, to see figures as of any date.

    Written under a new folder: ``history``, and ``quarantine`` for malformed lines.
    """
    study, out = SurgeStudy(spark, folder), fresh_folder(spark, "observation-history")
    study.quarantine.write.parquet(f"{out}/quarantine")
    return _write_table(balance.value_history(study.lines), f"{out}/history")


def malformed_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines left out because a code is not a number, with the failing column."""
    return SurgeStudy(spark, folder).quarantine


def balance_cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: lines, malformed lines, value, missing and junk cells."""
    return balance.cell_quality(SurgeStudy(spark, folder).lines)


def balance_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose labels are spelled differently across files."""
    return balance.label_conflicts(SurgeStudy(spark, folder).lines)


def duplicate_series_years(spark: SparkSession, folder: str) -> DataFrame:
    """Series-years with two or more distinct values in the raw load."""
    return balance.duplicate_series_years(SurgeStudy(spark, folder).observations)


def validity_masked_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations dated before an area existed or after it ended."""
    study = SurgeStudy(spark, folder)
    return cleaning.masked_observations(study.observations, study.tables.area_periods)


# -- groups and dimensions --------------------------------------------------------

def study_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of interest: members of the old or the new study group."""
    return SurgeStudy(spark, folder).study_areas


def area_group_membership(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area and scheme it belongs to."""
    return SurgeStudy(spark, folder).membership


def area_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of the clean panel with their official names (NULL when unofficial)."""
    return SurgeStudy(spark, folder).area_dimension


def commodity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity/element pairs of the clean panel with labels from the raw lines."""
    return SurgeStudy(spark, folder).commodity_dimension


# -- the panel ----------------------------------------------------------------------

def clean_balance_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The dense study panel, written as a table; conflicting values fail the job."""
    study = SurgeStudy(spark, folder)
    return _write_table(study.panel, fresh_folder(spark, "panel"))


def clean_balance_panel_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The dense panel over every listed commodity/element pair."""
    return SurgeStudy(spark, folder, StudyConfig(commodities=None)).panel


def year_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel year with its five-year period label (NULL before 1992)."""
    return SurgeStudy(spark, folder).periods


def panel_with_income_class(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with the area's income class."""
    study = SurgeStudy(spark, folder)
    return groups.add_region(study.panel, study.tables.area_groups, "Income")


def panel_wide_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with one column per axis year, one row per series."""
    study = SurgeStudy(spark, folder)
    return reshape.pivot_years(study.panel, SERIES, "value", study.years)


def series_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: first and last observed year, observed and missing years, longest gap."""
    panel = SurgeStudy(spark, folder).panel
    present = F.col("value").isNotNull().cast("int")
    running = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*SERIES)
    marked = panel.select(
        *SERIES, "year", "value",
        F.sum(present).over(running).alias("seen"),
        F.sum(present).over(whole).alias("total"),
    )
    inside = F.col("value").isNull() & (F.col("seen") >= 1) & (F.col("seen") < F.col("total"))
    # Null rows between two observations share the running count of observed rows.
    runs = marked.groupBy(*SERIES, "seen").agg(
        F.min(F.when(F.col("value").isNotNull(), F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("value").isNotNull(), F.col("year"))).alias("last_year"),
        F.count("value").alias("observed"),
        F.count(F.when(inside, 1)).alias("gap"),
    )
    return runs.groupBy(*SERIES).agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("observed").cast("bigint").alias("observed"),
        F.sum("gap").cast("bigint").alias("missing_inside"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def availability_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Series and areas with data per commodity and year, from 1992."""
    study = SurgeStudy(spark, folder)
    rows = study.panel.where(
        F.col("value").isNotNull() & (F.col("year") >= study.config.availability_from))
    return rows.groupBy("comcode", "year").agg(
        F.count(F.lit(1)).alias("n_series"), F.countDistinct("areacode").alias("n_areas"))


def availability_long(study: SurgeStudy) -> DataFrame:
    rows = study.panel.where(
        F.col("value").isNotNull() & (F.col("year") >= study.config.availability_from))
    rows = rows.join(F.broadcast(study.study_areas.select("areacode")), "areacode", "left_semi")
    return study.with_labels(rows.groupBy("areacode", "year").agg(F.count(F.lit(1)).alias("n_series")))


def quantity_data_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Series with data per area of interest and year from 1992, one column per year.

    Written as the ``quantityDataAvailability`` CSV report (NULL as NA).
    """
    study = SurgeStudy(spark, folder)
    wide = availability_matrix(study)
    return _report(wide, "quantityDataAvailability")


def availability_matrix(study: SurgeStudy) -> DataFrame:
    long = availability_long(study)
    years = [y for y in study.years if y >= study.config.availability_from]
    counted = sorted(r[0] for r in long.select("year").distinct().collect())
    wide = reshape.pivot_years(long, ["areacode", "areaname"], "n_series",
                               [y for y in years if y in set(counted)])
    return wide


# -- baselines and flags ------------------------------------------------------------

def series_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with the lagged three-year mean and population deviation."""
    return SurgeStudy(spark, folder).baselines


def rolling_stats_current(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with the unlagged three-year mean and population deviation."""
    return windows.rolling_stats(SurgeStudy(spark, folder).panel, 3)


def surge_flags_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Every baseline row under all 201 ratio rules; written as the calculations report."""
    study = SurgeStudy(spark, folder)
    flags = study.flags().select(*SERIES, "year", "rule", "value", "roll_mean", "roll_sd",
                                 "threshold", "surge")
    return _report(flags, "surges_calculations_by_year", run_date=reports.today(), na="", stored=False)


def surge_flags_fixture_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each baseline row flagged under mean*1.3 (ratio) and mean+SD*1 (sd)."""
    return SurgeStudy(spark, folder).headline_flags


def custom_rule_flags(baselines: DataFrame, name: str, limit) -> DataFrame:
    """Flags of one user-supplied rule: a name and a threshold expression."""
    return sweep.apply_rule(baselines, name, limit).select(
        *SERIES, "year", "rule", "threshold", "surge")


def surge_flags_custom_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The rule 'mean*1.2|mean+SD*1': the larger of the two thresholds."""
    study = SurgeStudy(spark, folder)
    a = threshold(RATIO, 1.2)
    b = threshold(DEVIATION, 1.0)
    limit = F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))
    return custom_rule_flags(study.baselines, "mean*1.2|mean+SD*1", limit)


#: Thresholds over the columns of a baseline row, by name.
OWN_RULES = {
    "ratio": "roll_mean * 1.3D",
    "deviation": "roll_mean + roll_sd",
    "both": "greatest(roll_mean * 1.3D, roll_mean + roll_sd)",
    "either": "least(roll_mean * 1.3D, roll_mean + roll_sd)",
    "by volatility": "CASE WHEN roll_sd < roll_mean * 0.2D THEN roll_mean * 1.1D ELSE roll_mean * 1.5D END",
}


def own_surge_rules_by_group(spark: SparkSession, folder: str, rules: Mapping[str, Column | str] = OWN_RULES) -> DataFrame:
    """How often each of several named rules finds a surge, per country group.

    A row is judged when it has a value and a whole baseline, whatever the rule.
    """
    study = SurgeStudy(spark, folder)
    judged = study.baselines.dropna(subset=["value", "roll_mean", "roll_sd"])
    table = aggregates.group_counts(sweep.apply_rules(judged, rules), study.members(), ["rule"])
    return table.where("eligible > 0").select("group_name", "rule", "surges", "eligible", aggregates.frequency().alias("frequency"))


def critical_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """value / roll_mean for judged rows with a positive baseline."""
    b = SurgeStudy(spark, folder).baselines
    return b.where(F.col("value").isNotNull() & (F.col("roll_mean") > 0)).select(
        *SERIES, "year", (F.col("value") / F.col("roll_mean")).alias("critical"))


# -- per-series counts ---------------------------------------------------------------

def eligible_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and rule: judged years and surges found."""
    study = SurgeStudy(spark, folder)
    runs = curves.run_counts(study.ranges(), SERIES)
    curve = curves.curve_from_runs(runs, SERIES, study.ratio_grid)
    return curve.select(*SERIES, "rule", "eligible", "surges")


def country_surges_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Surges per series, year and rule; an unknown flag counts as 0."""
    return _country_by_year(SurgeStudy(spark, folder))


def _country_by_year(study: SurgeStudy) -> DataFrame:
    return study.flags().select(
        *SERIES, "year", "rule", F.coalesce("surge", F.lit(0)).cast("bigint").alias("surges"))


def country_period_table(study: SurgeStudy) -> DataFrame:
    """Surges per series, period and rule from surge runs, periods without one kept."""
    keys = [*SERIES, "period"]
    cells = study.with_periods(study.baselines.select(*SERIES, "year")).select(*keys).distinct()
    runs = curves.run_counts(study.with_periods(study.ranges()), keys)
    return curves.curve_from_runs(runs, keys, study.ratio_grid, cells=cells).select(*keys, "rule", "surges")


def country_surges_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Surges per series, five-year period and rule; written as a CSV report."""
    study = SurgeStudy(spark, folder)
    table = country_period_table(study)
    return _report(table, "surges_countries_by_periods", run_date=reports.today())


def _regional(country: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    joined = country.join(F.broadcast(members), "areacode")
    return joined.groupBy("group_name", *keys).agg(F.sum("surges").cast("bigint").alias("surges"))


def regional_period_table(study: SurgeStudy) -> DataFrame:
    return _regional(country_period_table(study), study.members(study.config.curve_schemes),
                     ["comcode", "elecode", "period", "rule"])


def regional_year_table(study: SurgeStudy) -> DataFrame:
    """Surges per group, pair, year and rule, zero cells kept, without rows x rules.

    Each judged row's run of surging rules is counted per group, pair, year and
    run; the runs become start/stop events summed over the rule index. Every
    (group, pair, year) with a member series gets all rules, judged or not.
    """
    keys = ["comcode", "elecode", "year"]
    members = F.broadcast(study.members(study.config.yearly_schemes))
    grid = study.ratio_grid
    cells = (study.baselines.select("areacode", *keys).distinct()
             .join(members, "areacode").select("group_name", *keys).distinct())
    runs = curves.run_counts(study.ranges(grid), ["areacode", *keys])
    grouped = runs.join(members, "areacode").groupBy(
        "group_name", *keys, "surge_start", "surge_stop").agg(F.sum("n").alias("n"))
    curve = curves.curve_from_runs(grouped, ["group_name", *keys], grid, cells=cells)
    return curve.select("group_name", *keys, "rule", "surges")


def regional_surges_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Surges per group, pair, period and rule; written as a CSV report."""
    study = SurgeStudy(spark, folder)
    table = regional_period_table(study)
    return _report(table, "surges_regions_by_periods", run_date=reports.today())


def regional_surges_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Surges per group (income classes included), pair, year and rule; written as CSV."""
    study = SurgeStudy(spark, folder)
    table = regional_year_table(study)
    return _report(table, "surges_regions_by_years", run_date=reports.today())


def labelled_reports(study: SurgeStudy) -> dict[str, DataFrame]:
    """The country and regional reports with names beside their codes."""
    tables = {"surges_countries_by_periods": country_period_table(study),
              "surges_regions_by_periods": regional_period_table(study),
              "surges_regions_by_years": regional_year_table(study)}
    out = {}
    for name, table in tables.items():
        rows = study.with_labels(table)
        has = rows.columns
        out[name] = rows.select(
            F.lit(name).alias("report"), (F.col("areacode") if "areacode" in has else F.lit(None).cast("int")).alias("areacode"),
            F.col("areaname" if "areacode" in has else "group_name").alias("place"), "comcode", "comname", "elecode", "elename", "eleunit",
            F.col("period" if "period" in has else "year").cast("string").alias("period"), "rule", "surges")
    return out


#: Order of a labelled report; rules come by family and multiplier.
READING_ORDER = ("place", "comname", "period", "areacode", "comcode", "elecode")


def labelled_surge_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The country and regional surge reports ready to read, each also written as sorted CSV."""
    built = labelled_reports(SurgeStudy(spark, folder))
    return reduce(DataFrame.unionByName, [_report(table, name, order=READING_ORDER) for name, table in built.items()])


def export_table(study: SurgeStudy) -> DataFrame:
    flags = study.flags().join(F.broadcast(study.study_areas.select("areacode")), "areacode",
                               "left_semi")
    measures = {m: m for m in ("value", "roll_mean", "roll_sd", "threshold", "surge")}
    return reshape.unpivot_measures(flags, [*SERIES, "year", "rule"], measures)


def surges_by_country_year_export(spark: SparkSession, folder: str) -> DataFrame:
    """Long export of value, baseline, threshold and flag for the areas of interest."""
    study = SurgeStudy(spark, folder)
    table = export_table(study)
    return _report(table, "surges_by_country_year", run_date=reports.today(), na="", stored=False)


# -- group tables and curves -----------------------------------------------------------

def _group_table(study: SurgeStudy) -> DataFrame:
    keys = ["comcode", "elecode", "year"]
    return group_curve(study, study.members(), keys).select("group_name", *keys, "rule", "surges", "eligible")


def group_surge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Surges and judged rows per group, pair, year and rule (cells with judged rows)."""
    return _group_table(SurgeStudy(spark, folder))


def group_curve(study: SurgeStudy, members: DataFrame, keys: list[str],
                grid: RuleGrid | None = None) -> DataFrame:
    """Surge frequency per group, extra keys and rule, from per-area surge runs."""
    grid = grid or study.ratio_grid
    runs = curves.run_counts(study.ranges(grid), ["areacode", *keys])
    grouped = runs.join(F.broadcast(members), "areacode").groupBy(
        "group_name", *keys, "surge_start", "surge_stop").agg(F.sum("n").alias("n"))
    return curves.curve_from_runs(grouped, ["group_name", *keys], grid)


def surge_frequency_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Share of judged rows that surge, per group, as the multiplier moves from 1 to 3."""
    study = SurgeStudy(spark, folder)
    return group_curve(study, study.members(), []).select(
        "group_name", "rule", "family", "multiplier", "surges", "eligible", "frequency")


def surge_frequency_by_group_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves over every listed commodity/element pair."""
    study = SurgeStudy(spark, folder, StudyConfig(commodities=None))
    return group_curve(study, study.members(), []).select(
        "group_name", "rule", "surges", "eligible", "frequency")


def surge_frequency_curve_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves from surge-run histograms; frequencies are in fact exact."""
    study = SurgeStudy(spark, folder)
    return group_curve(study, study.members(), []).select(
        "group_name", "rule", "eligible", "surges", "frequency")


def surge_frequency_by_income_class(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves with income classes as the groups."""
    study = SurgeStudy(spark, folder)
    return group_curve(study, study.members(["Income"]), []).select(
        "group_name", "rule", "surges", "eligible", "frequency")


def surge_frequency_by_development_status(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves with development statuses as the groups."""
    study = SurgeStudy(spark, folder)
    return group_curve(study, study.members(["Development"]), []).select(
        "group_name", "rule", "surges", "eligible", "frequency")


def surge_frequency_sd_rules_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves under mean + k standard deviations, k from 1 to 3."""
    study = SurgeStudy(spark, folder)
    return group_curve(study, study.members(), [], study.deviation_grid).select(
        "group_name", "rule", "family", "multiplier", "surges", "eligible", "frequency")


def surge_frequency_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The frequency curve of each single area."""
    study = SurgeStudy(spark, folder)
    runs = curves.run_counts(study.ranges(), ["areacode"])
    return curves.curve_from_runs(runs, ["areacode"], study.ratio_grid).select(
        "areacode", "rule", "surges", "eligible", "frequency")


def surge_frequency_by_group_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """The group curves per commodity, with its label."""
    study = SurgeStudy(spark, folder)
    curve = group_curve(study, study.members(), ["comcode"])
    return study.with_labels(curve).select(
        "group_name", "comcode", "comname", "rule", "surges", "eligible", "frequency")


def surge_frequency_by_group_year(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency per group, commodity, year and rule, elements summed."""
    study = SurgeStudy(spark, folder)
    curve = group_curve(study, study.members(), ["comcode", "year"])
    return study.with_labels(curve).select(
        "group_name", "comcode", "comname", "year", "rule", "surges", "eligible", "frequency")


def surge_frequency_by_group_period(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency per group, commodity, five-year period and rule (NULL period included)."""
    study = SurgeStudy(spark, folder)
    grid = study.ratio_grid
    ranged = study.with_periods(study.ranges(grid))
    runs = curves.run_counts(ranged, ["areacode", "comcode", "period"])
    grouped = runs.join(F.broadcast(study.members()), "areacode").groupBy(
        "group_name", "comcode", "period", "surge_start", "surge_stop").agg(F.sum("n").alias("n"))
    return curves.curve_from_runs(grouped, ["group_name", "comcode", "period"], grid).select(
        "group_name", "comcode", "period", "rule", "surges", "eligible", "frequency")


def multiplier_at_target_frequency(spark: SparkSession, folder: str, target: float = 0.1
                                   ) -> DataFrame:
    """Per group, the smallest multiplier whose surge frequency is at most the target."""
    low = F.when(F.col("frequency") <= target, F.col("multiplier"))
    return surge_frequency_by_group(spark, folder).groupBy("group_name").agg(
        F.min(low).alias("multiplier"), F.min_by("frequency", low).alias("frequency"))


def surge_frequency_intervals_by_group(spark: SparkSession, folder: str, replicates: int = 20_000) -> DataFrame:
    """Surge frequency under mean*1.3 per group with a 95 percent interval.

    Observations of one area move together, so the interval comes from resampling
    whole areas: each replicate draws as many areas as the group has, with replacement,
    and its frequency is the draw's surges over its judged rows. A hash picks the areas,
    so a rerun draws the same. With 20,000 replicates the ends of the interval are within
    about 0.3 points of the 2.5 and 97.5 percent points. A group is a list of some
    hundred areas at most, as the classification has a fixed size.
    """
    study = SurgeStudy(spark, folder)
    per_area = aggregates.surge_counts(study.headline_flags, ["areacode"], "ratio").where("eligible > 0")
    per_group = per_area.join(F.broadcast(study.members()), "areacode").groupBy("group_name").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("surges").alias("surges"), F.sum("eligible").alias("eligible"),
        F.sort_array(F.collect_list(F.struct("areacode", "surges", "eligible"))).alias("members"))
    exact = ["group_name", "areas", "surges", "eligible"]
    draws = per_group.select(*exact, "members", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))

    def add(total: Column, draw: Column) -> Column:
        area = F.get("members", F.pmod(F.xxhash64("group_name", "replicate", draw), F.col("areas")).cast("int"))
        return F.struct((total.surges + area.surges).alias("surges"), (total.eligible + area.eligible).alias("eligible"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("surges"), F.lit(0).cast("bigint").alias("eligible"))
    drawn = draws.select(*exact, F.aggregate(F.sequence(F.lit(1), F.col("areas")), nothing, add).alias("drawn"))
    ends = F.percentile(F.col("drawn.surges") / F.col("drawn.eligible"), [0.025, 0.975])
    return drawn.groupBy(*exact).agg(ends.alias("ends")).select(
        *exact, aggregates.frequency().alias("frequency"),
        F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


def surge_revisions_by_late_files(spark: SparkSession, folder: str, cut: str = MERGE_CUT) -> DataFrame:
    """Headline surge flags that the files from ``cut`` on changed, over all listed pairs.

    Value, baseline mean and flag are given before and after; NULL stands for a
    series-year that could not be judged or was absent.
    """
    config = StudyConfig(commodities=None)
    lines = SurgeStudy(spark, folder).lines

    def flags(state: DataFrame, name: str) -> DataFrame:
        study = SurgeStudy(spark, folder, config, observations=balance.load_observations(state))
        return study.headline_flags.select(*SERIES, "year", *(
            F.col(c).alias(f"{c}_{name}") for c in ("value", "roll_mean", "ratio")))

    before = flags(lines.where(F.col("file_time") < F.to_timestamp(F.lit(cut))), "before")
    both = before.join(flags(lines, "after"), [*SERIES, "year"], "full")
    return both.where(~F.col("ratio_before").eqNullSafe(F.col("ratio_after"))).select(
        *SERIES, "year", *(f"{c}_{state}" for c in ("value", "roll_mean", "ratio") for state in ("before", "after")))


def surge_window_sensitivity(spark: SparkSession, folder: str,
                             sizes: tuple[int, ...] = (2, 3, 4, 5)) -> DataFrame:
    """Group frequency under mean*1.3 for baselines of 2, 3, 4 and 5 years.

    All window lengths come from one Window node; each panel row then yields one
    flag per length.
    """
    study = SurgeStudy(spark, folder)
    panel = study.panel
    for n in sizes:
        panel = windows.lagged_mean(panel, n, name=f"_mean{n}")
    k = study.config.headline_ratio
    flags = panel.select(
        "areacode",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("window"),
                     surge_flag("value", F.col(f"_mean{n}") * F.lit(k)).alias("surge"))
            for n in sizes
        ])).alias("f"),
    ).select("areacode", "f.window", "f.surge")
    table = aggregates.group_counts(flags, study.members(), ["window"])
    return table.where(F.col("eligible") > 0).select(
        "window", "group_name", "surges", "eligible", aggregates.frequency().alias("frequency"))


# -- headline-rule reports -------------------------------------------------------------

def commodity_period_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency under mean*1.3 per commodity and five-year period, all areas."""
    study = SurgeStudy(spark, folder)
    flags = study.with_periods(study.headline_flags)
    return aggregates.frequency_table(flags, ["comcode", "period"], "ratio")


def simultaneous_surges_by_commodity_year(spark: SparkSession, folder: str) -> DataFrame:
    """Areas surging together per commodity and year under mean*1.3."""
    flags = SurgeStudy(spark, folder).headline_flags
    table = flags.groupBy("comcode", "year").agg(
        F.countDistinct(F.when(F.col("ratio") == 1, F.col("areacode"))).alias("surging_areas"),
        F.countDistinct(F.when(F.col("ratio").isNotNull(), F.col("areacode"))).alias("judged_areas"),
    )
    return table.where(F.col("judged_areas") > 0)


def surge_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulation of mean*1.3 against mean+SD*1 per commodity."""
    flags = SurgeStudy(spark, folder).headline_flags
    both = flags.where(F.col("ratio").isNotNull() & F.col("sd").isNotNull())
    return both.groupBy("comcode", "ratio", "sd").agg(F.count(F.lit(1)).alias("rows"))


def surge_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive surge years (mean*1.3) per series."""
    return _episodes(SurgeStudy(spark, folder).headline_flags)


def _episodes(flags: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("year")
    hit = F.coalesce(F.col("ratio") == 1, F.lit(False))
    # Rows of one run share (row number - surges so far).
    marked = flags.select(
        *SERIES, "year", "value", hit.alias("hit"),
        (F.row_number().over(w) - F.sum(hit.cast("int")).over(w)).alias("run"),
    ).where(F.col("hit"))
    return marked.groupBy(*SERIES, "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"), F.max("value").alias("peak_value"),
    ).drop("run")


# Episodes of this many years or more share the last duration bucket.
LONGEST_DURATION = 3


def surge_duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many mean*1.3 surge episodes last one, two, or three or more years.

    One row per group, commodity/element pair and duration (3 stands for three or
    more years), with the episode count and its share of the cell's episodes. An
    area's episodes count in every group it belongs to. Episodes are counted per
    area and pair first, so only that small table meets the group membership.
    """
    study = SurgeStudy(spark, folder)
    episodes = _episodes(study.headline_flags)
    duration = F.least(F.col("years"), F.lit(LONGEST_DURATION)).alias("duration")
    per_area = episodes.groupBy("areacode", "comcode", "elecode", duration).agg(
        F.count(F.lit(1)).alias("n"))
    cells = per_area.join(F.broadcast(study.members()), "areacode").groupBy(
        "group_name", "comcode", "elecode", "duration").agg(F.sum("n").alias("episodes"))
    cell = Window.partitionBy("group_name", "comcode", "elecode")
    return cells.select(
        "group_name", "comcode", "elecode", "duration", "episodes",
        (F.col("episodes") / F.sum("episodes").over(cell)).alias("share"))


def top_surge_series(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The series with the most surges under mean*1.3 (a top-k report)."""
    flags = SurgeStudy(spark, folder).headline_flags
    counts = aggregates.surge_counts(flags, SERIES, "ratio")
    order = [F.col("surges").desc(), F.col("eligible").asc(), *[F.col(k).asc() for k in SERIES]]
    best = counts.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *SERIES, "surges", "eligible")


def first_surge_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the first surge year under mean*1.3 and the judged years before it."""
    flags = SurgeStudy(spark, folder).headline_flags
    whole = Window.partitionBy(*SERIES)
    marked = flags.withColumn(
        "first_year", F.min(F.when(F.col("ratio") == 1, F.col("year"))).over(whole))
    return marked.where(F.col("first_year").isNotNull()).groupBy(*SERIES).agg(
        F.first("first_year").alias("first_year"),
        F.count(F.when(F.col("ratio").isNotNull() & (F.col("year") < F.col("first_year")), 1))
        .alias("judged_before"),
    )


def group_rollup_generic(spark: SparkSession, folder: str) -> DataFrame:
    """Country-level surges and judged rows under mean*1.3 rolled up to every scheme.

    One row per scheme, group, commodity and year; any other measure rolls up the
    same way with :func:`tradepanel.operators.groups.group_rollup`.
    """
    study = SurgeStudy(spark, folder)
    country = aggregates.surge_counts(study.headline_flags, ["areacode", "comcode", "year"], "ratio")
    membership = study.membership.select("areacode", "scheme", "group_name")
    return groups.group_rollup(country, membership, ["surges", "eligible"],
                               by=["scheme", "comcode", "year"])
