"""Reading the study's tables from a folder of parquet or CSV files.

The raw balance lines, the lookups and the trade extract are each one dataset
named after the table. Reads are lazy: column pruning and filters reach the
parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.session import fresh_folder
from tradepanel.sources import csv_files

# Columns of the trade extract that the price and trade-surge jobs use.
TRADE_COLUMNS = (
    "Nomenclature", "ProductCode", "ProductDescription", "ReporterISO3", "Year",
    "PartnerISO3", "PartnerName", "TradeFlowName", "TradeValue1000USD", "Quantity",
    "QuantityToken", "NetWeightKGM",
)

# Columns of the published area list and trade extract that the tables name otherwise.
PUBLISHED_NAMES = {
    "Country Code": "areacode",
    "M49 Code": "m49_code",
    "ISO3 Code": "iso3",
    "Country": "country",
    "Start Year": "start_year",
    "End Year": "end_year",
    "TradeValue in 1000 USD": "TradeValue1000USD",
    "NetWeight in KGM": "NetWeightKGM",
}

# Types of the number columns in CSV files; every other column is text.
NUMBER_TYPES = {
    "comcode": "int", "elecode": "int", "areacode": "int", "m49_code": "int", "start_year": "int",
    "end_year": "int", "Code": "int", "Year": "int", "TradeValue1000USD": "double",
    "Quantity": "double", "NetWeightKGM": "double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass
class StudyTables:
    """Lazy handles on the tables of one data folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def balance_rows(self) -> DataFrame:
        return self._read("balance_rows")

    @property
    def rejected_lines(self) -> DataFrame | None:
        """Balance lines that could not be read as rows; tables have none."""
        return None

    @property
    def commodity_pairs(self) -> DataFrame:
        return self._read("commodity_pairs").select(
            F.col("comcode").cast("int"), F.col("comname"),
            F.col("elecode").cast("int"), F.col("elename"),
        )

    @property
    def area_periods(self) -> DataFrame:
        return self._read("area_periods")

    @property
    def area_groups(self) -> DataFrame:
        return self._read("area_groups")

    @property
    def product_commodities(self) -> DataFrame:
        return self._read("product_commodities").select("ProductCode", F.col("comcode").cast("int"))

    @property
    def trade_flows(self) -> DataFrame:
        return self._read("trade_flows").select(*TRADE_COLUMNS)

    @property
    def trade_flows_all_columns(self) -> DataFrame:
        """The extract as stored, for checks that compare whole rows."""
        return self._read("trade_flows")


@dataclass
class CsvTables(StudyTables):
    """The tables as CSV files with headers, below one folder.

    ``balance_rows`` is a folder of balance files whose headers may differ;
    ``commodity_pairs``, ``area_periods``, ``area_groups`` and ``trade_flows`` are each a
    file or folder ending in ``.csv``. Columns are found by name, those of the published
    files included. Empty text is NULL; text in a number column fails the job.
    """

    def _read(self, name: str) -> DataFrame:
        rows = self.spark.read.options(header=True, **csv_files.CSV_OPTIONS).csv(
            f"{self.folder.rstrip('/')}/{name}.csv").withColumnsRenamed(PUBLISHED_NAMES)
        return rows.withColumns({c: F.col(c).cast(NUMBER_TYPES[c]) for c in rows.columns if c in NUMBER_TYPES})

    @cached_property
    def balance_files(self) -> csv_files.BalanceFiles:
        """The balance files, parsed once: a study reads their lines again for most reports."""
        files = csv_files.read_balance_files(self.spark, f"{self.folder.rstrip('/')}/balance_rows")
        return files.stored(fresh_folder(self.spark, "balance-lines"))

    @property
    def balance_rows(self) -> DataFrame:
        return self.balance_files.lines

    @property
    def rejected_lines(self) -> DataFrame:
        return self.balance_files.rejected
