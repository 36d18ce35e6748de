"""The whole quantity surge study in one call: raw lines to the six CSV reports.

A run writes into one folder per run date. Each report is written once, with its
row count and total stored beside it; one without them (a run stopped mid-write)
is written again from scratch. Restarting a stopped run therefore finishes the
missing reports, never duplicates a finished one and returns the same figures.

The folder's name also holds a fingerprint of the input tables, so a run over
changed tables starts afresh instead of finding old reports.

Numbers are written as plain decimals (``10000000``, ``1.3``), not in the JVM's
exponent form (``1.0E7``), wherever such a text keeps the number exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tradepanel.config import SERIES_KEYS, StudyConfig
from tradepanel.operators import cleaning
from tradepanel.plans import quantity, trade
from tradepanel.plans.study import SurgeStudy
from tradepanel.session import checkpoint_root, fresh_folder
from tradepanel.sources import reports
from tradepanel.sources.tables import StudyTables

# Report names, the NULL text each uses, and whether the run date is in the name.
QUANTITY_REPORTS = (
    ("quantityDataAvailability", "NA", True),
    ("surges_by_country_year", "", True),
    ("surges_calculations_by_year", "", True),
    ("surges_countries_by_periods", "NA", True),
    ("surges_regions_by_periods", "NA", True),
    ("surges_regions_by_years", "NA", True),
)
PRICE_REPORT = ("imp_exp_prices_upd_2", "NA", False)


def plain_number(col: Column) -> Column:
    """Text of a double that reads back as the same double; NaN and infinities as words.

    Without exponent or trailing zeros where 12 decimals are enough, else the JVM's text.
    """
    text = col.cast("string")
    fixed = F.regexp_replace(
        F.regexp_replace(col.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1"),
        r"\.$", "")
    fixed = F.when(fixed.try_cast("double") == col, fixed).otherwise(text)
    return (
        F.when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Inf"))
        .when(col == float("-inf"), F.lit("-Inf"))
        .when(col == 0, F.lit("0"))
        # Most numbers have no exponent: they are plain already, but for the ".0" of a whole one.
        .when(~text.contains("E"), F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text))
        .otherwise(fixed)
    )


def with_plain_numbers(df: DataFrame) -> DataFrame:
    """Every floating-point column rendered by :func:`plain_number`."""
    return df.select(*[
        plain_number(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def study_reports(study: SurgeStudy) -> dict[str, DataFrame]:
    """The six quantity reports of one study, lazily built."""
    series = list(SERIES_KEYS)
    flags = study.flags().select(*series, "year", "rule", "value", "roll_mean", "roll_sd",
                                 "threshold", "surge")
    return {
        "quantityDataAvailability": quantity.availability_matrix(study),
        "surges_by_country_year": quantity.export_table(study),
        "surges_calculations_by_year": flags,
        "surges_countries_by_periods": quantity.country_period_table(study),
        "surges_regions_by_periods": quantity.regional_period_table(study),
        "surges_regions_by_years": quantity.regional_year_table(study),
    }


def check_no_conflicts(study: SurgeStudy) -> None:
    """Fail when a cleaned series-year carries two different values."""
    conflicts = cleaning.duplicate_keys(study.cleaned, [*SERIES_KEYS, "year"])
    if not conflicts.isEmpty():
        sample = conflicts.orderBy(*SERIES_KEYS, "year").first()
        raise ValueError(f"conflicting values for series-year {sample.asDict()}")


def fingerprint(tables: StudyTables, config: StudyConfig, with_prices: bool) -> str:
    """Digest of every input row, whatever their order, and of the parameters."""
    inputs = [tables.balance_rows, tables.commodity_pairs, tables.area_periods, tables.area_groups]
    if with_prices:
        inputs.append(tables.trade_flows)
    found = [repr(config)]
    for table in inputs:
        row = F.xxhash64(*table.columns).cast("decimal(38,0)")
        found.append(str(table.agg(F.count(F.lit(1)), F.sum(row)).first()))
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:16]


def run_study(tables: StudyTables, out: str | None = None, run_date: str | None = None,
              with_prices: bool = False) -> DataFrame:
    """Run the study on ``tables`` and write its CSV reports below ``out``.

    They go to a folder named by the run date and the fingerprint of the inputs, and
    malformed raw lines to ``quarantine`` and CSV lines with a wrong number of fields to
    ``rejected`` beside them. Returns one row per report with
    the number of rows written and the sum of the numbers in its measure columns.
    """
    spark = tables.spark
    run_date = run_date or reports.today()
    study = SurgeStudy(spark, tables.folder, tables=tables)
    inputs = fingerprint(tables, study.config, with_prices)
    out = f"{out or checkpoint_root(spark)}/surge-study-{run_date}-{inputs}"
    quarantine = f"{out}/quarantine"
    if not reports.is_complete(spark, quarantine):
        study.quarantine.write.mode("overwrite").parquet(quarantine)
    rejected = tables.rejected_lines
    if rejected is not None and not reports.is_complete(spark, f"{out}/rejected"):
        rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    check_no_conflicts(study)
    built = study_reports(study)
    if with_prices:
        built[PRICE_REPORT[0]] = trade.price_report(tables.trade_flows)
    written = []
    for name, na, dated in (*QUANTITY_REPORTS, PRICE_REPORT):
        if name in built:
            written.append((name, *reports.write_report_once(
                built[name], out, name, run_date if dated else None, na, with_plain_numbers)))
    return spark.createDataFrame(written, "report string, rows bigint, total double")


def surge_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """The study with its defaults, written under a folder for today's run date."""
    return run_study(StudyTables(spark, folder)).select("report", "rows")


def report_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report folder, the price report included, in a new folder of its own."""
    return run_study(StudyTables(spark, folder), out=fresh_folder(spark, "exports"), with_prices=True)
