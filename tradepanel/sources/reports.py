"""CSV report folders: header, chosen NULL text and an optional run date in the name.

Each report is a folder of CSV part files written by the executors.
:func:`write_report_once` leaves a finished one alone, so a restarted run never
writes a report twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.session import path_exists
from tradepanel.sources.csv_files import CSV_OPTIONS

# What reports without year columns measure.
MEASURE_COLUMNS = ("amount", "surge", "surges")


def today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def report_path(folder: str, name: str, run_date: str | None = None) -> str:
    stem = f"{name}_{run_date}" if run_date else name
    return f"{folder.rstrip('/')}/{stem}"


def sort_report(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Rows in the order of the columns, missing values last."""
    return df.orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns])


def write_report_csv(df: DataFrame, folder: str, name: str, run_date: str | None = None,
                     na: str = "NA") -> str:
    """Write ``df`` as a CSV report folder and return its path."""
    path = report_path(folder, name, run_date)
    (df.write.mode("overwrite")
     .options(header=True, nullValue=na, emptyValue="", **CSV_OPTIONS)
     .csv(path))
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed report (its _SUCCESS marker)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_report_csv(spark: SparkSession, path: str, schema: StructType | None = None, na: str = "NA") -> DataFrame:
    """A written report; all columns as text without a schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.options(header=True, nullValue=na, **CSV_OPTIONS).csv(path)


def measure_total(df: DataFrame) -> Column:
    """Sum of a report's measures: its year columns, else the first measure column it has."""
    measures = [c for c in df.columns if c.isdigit()] or [c for c in MEASURE_COLUMNS if c in df.columns][:1]
    return sum((F.coalesce(F.sum(F.col(f"`{c}`").cast("double")), F.lit(0.0)) for c in measures), F.lit(0.0))


def write_report_once(df: DataFrame, folder: str, name: str, run_date: str | None = None,
                      na: str = "NA", render: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[int, float]:
    """Write a report unless it is finished; return its row count and the sum of its measures.

    Both are observed while the rows are written and stored beside the report. With them the
    report is finished, so a restart reads them instead of the report. ``render`` turns
    values into the texts to write.
    """
    spark, path = df.sparkSession, report_path(folder, name, run_date)
    totals = f"{path}_totals"
    if not is_complete(spark, totals):
        seen = Observation(name)
        watched = df.observe(seen, F.count(F.lit(1)).alias("rows"), measure_total(df).alias("total"))
        write_report_csv(render(watched), folder, name, run_date, na)
        found = seen.get
        spark.createDataFrame([(found["rows"], found["total"])], "rows bigint, total double").coalesce(
            1).write.mode("overwrite").parquet(totals)
    return tuple(spark.read.parquet(totals).first())
