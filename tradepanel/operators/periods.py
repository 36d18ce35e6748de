"""Reporting periods: runs of consecutive years present in the data.

Periods count the years that occur, not calendar years: with 1994 missing, the
first five-year run from 1992 is 1992, 1993, 1995, 1996, 1997. The label is the
first year, '/', and the last two digits of the last year ('1992/96'; a lone
year reads '2016/16'). Years before the start have no period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_periods(years: DataFrame, size: int = 5, start: int | None = None,
                 year: str = "year") -> DataFrame:
    """year, period for every distinct year of ``years``.

    The input is a year column; its distinct values are a calendar-bounded list,
    so the unpartitioned window here orders a few dozen rows.
    """
    distinct = years.select(F.col(year).alias("year")).where(F.col("year").isNotNull()).distinct()
    eligible = distinct if start is None else distinct.where(F.col("year") >= start)
    numbered = eligible.withColumn(
        "bucket", F.floor((F.row_number().over(Window.orderBy("year")) - 1) / size)
    )
    w = Window.partitionBy("bucket")
    labelled = numbered.select(
        "year",
        F.concat(
            F.min("year").over(w).cast("string"),
            F.lit("/"),
            F.substring(F.max("year").over(w).cast("string"), 3, 2),
        ).alias("period"),
    )
    return distinct.join(labelled, "year", "left")


def add_periods(df: DataFrame, periods: DataFrame, year: str = "year") -> DataFrame:
    """Attach the period of each row's year (broadcast: one row per calendar year)."""
    return df.join(F.broadcast(periods.withColumnRenamed("year", year)), year, "left")
