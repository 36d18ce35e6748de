"""Jobs on where imports come from and what they replace.

Each takes a Spark session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.config import StudyConfig
from tradepanel.plans.study import SurgeStudy
from tradepanel.plans.trade import mean_of_years_before
from tradepanel.sources import balance
from tradepanel.sources.tables import StudyTables

#: Element code of domestic production.
PRODUCTION = 51
#: Partner code of the total over all partners.
WORLD = "WLD"


class TablesWithoutProduction(StudyTables):
    """The same tables, production left out of the pairs to analyse."""

    @property
    def commodity_pairs(self) -> DataFrame:
        return super().commodity_pairs.where(F.col("elecode") != PRODUCTION)


def import_surges_with_production_falls(spark: SparkSession, folder: str) -> DataFrame:
    """Share of years with production below its baseline, in surge and other years, per group.

    Surges are those of mean*1.3 over all listed pairs but production. Production is the value
    that holds now, its baseline the mean of the three calendar years before. A year counts
    where all of it is known.
    """
    study = SurgeStudy(spark, folder, StudyConfig(commodities=None), TablesWithoutProduction(spark, folder))
    made = balance.value_history(study.lines.where(balance.parse_code("elecode") == PRODUCTION))
    made = made.where("valid_to is null").select("areacode", "comcode", "year", F.col("value").alias("made"))
    usual = made.withColumn("usual", mean_of_years_before("made", ("areacode", "comcode"))).dropna()
    flags = study.headline_flags.where("ratio is not null").select("areacode", "comcode", "year", F.col("ratio").alias("surge"))
    counts = flags.join(usual, ["areacode", "comcode", "year"]).groupBy("areacode", "surge").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if(F.col("made") < F.col("usual")).alias("falls"))
    totals = counts.join(F.broadcast(study.members()), "areacode").groupBy("group_name", "surge").agg(
        F.sum("judged").alias("judged"), F.sum("falls").alias("falls"))
    return totals.withColumn("fall_share", F.col("falls") / F.col("judged"))


def import_surge_suppliers(spark: SparkSession, folder: str, years_before: int = 3) -> DataFrame:
    """Each supplier's value and share of imports in a surge year, beside the years before.

    Surges are those of mean*1.3 over all listed pairs. A product counts fully in each of its
    commodities. Trade is summed per supplier and year first; only these sums meet the surges,
    each in its own year and as part of the baseline of the following ones.
    """
    tables, keys = StudyTables(spark, folder), ["areacode", "comcode", "year", "nomenclature", "partner_iso3"]
    flows = tables.trade_flows.where((F.col("TradeFlowName") == "Import") & (F.col("PartnerISO3") != WORLD)).select(
        F.col("Nomenclature").alias("nomenclature"), "ProductCode", F.col("ReporterISO3").alias("iso3"),
        F.col("PartnerISO3").alias("partner_iso3"), "Year", "TradeValue1000USD").distinct()
    areas = F.broadcast(tables.area_periods.select("areacode", "iso3"))
    traded = flows.join(tables.product_commodities.distinct(), "ProductCode").groupBy(
        "iso3", "comcode", F.col("Year").alias("year"), "nomenclature", "partner_iso3").agg(
        F.sum("TradeValue1000USD").alias("value")).join(areas, "iso3")
    later = F.explode(F.sequence(F.lit(0), F.lit(years_before))).alias("later")
    seen = traded.select("*", later).withColumn("year", F.col("year") + F.col("later"))
    study = SurgeStudy(spark, folder, StudyConfig(commodities=None), tables)
    surges = study.headline_flags.where("ratio = 1").select("areacode", "comcode", "year").distinct()
    part = lambda of: F.coalesce(F.sum(F.when(of, F.col("value"))), F.lit(0.0))
    rows = seen.join(surges, ["areacode", "comcode", "year"]).groupBy(*keys).agg(
        part(F.col("later") == 0).alias("value_kusd"), (part(F.col("later") > 0) / years_before).alias("baseline_kusd"))
    surge = Window.partitionBy(*keys[:4])
    share = lambda name: F.try_divide(name, F.sum(name).over(surge))
    return rows.select(*keys, "value_kusd", "baseline_kusd", share("value_kusd").alias("share"), share("baseline_kusd").alias("baseline_share"))


def imports_filled_from_partner_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Imports between listed areas, those that weren't reported from the partner's exports.

    Both records of one trade meet in one group, so a single shuffle finds and compares them.
    ``mirror_ratio`` is the exported over the imported value where both were reported.
    """
    tables = StudyTables(spark, folder)
    is_import = F.col("TradeFlowName") == "Import"
    side = lambda one, other: F.when(is_import, F.col(one)).otherwise(F.col(other))
    rows = tables.trade_flows.where(F.col("TradeFlowName").isin("Import", "Export")).select(
        F.col("Nomenclature").alias("nomenclature"), F.col("ProductCode").alias("product_code"),
        side("ReporterISO3", "PartnerISO3").alias("importer_iso3"), side("PartnerISO3", "ReporterISO3").alias("exporter_iso3"),
        F.col("Year").alias("year"), is_import.alias("is_import"),
        F.struct(F.col("TradeValue1000USD").alias("value_kusd"), F.col("Quantity").alias("quantity"), F.col("QuantityToken").alias("quantity_unit")).alias("record"))
    listed = tables.area_periods.where("iso3 is not null").select("iso3").distinct()
    for name in ("importer_iso3", "exporter_iso3"):
        rows = rows.join(F.broadcast(listed.withColumnRenamed("iso3", name)), name, "left_semi")
    keys = ["nomenclature", "product_code", "importer_iso3", "exporter_iso3", "year"]
    # repeated rows are copies, so any of them will do
    both = rows.groupBy(*keys).agg(
        F.max(F.when(F.col("is_import"), F.col("record"))).alias("imported"), F.max(F.when(~F.col("is_import"), F.col("record"))).alias("exported"))
    return both.select(
        *keys, F.when(F.col("imported").isNotNull(), "import").otherwise("export").alias("source"),
        F.coalesce("imported", "exported").alias("record"), F.try_divide("exported.value_kusd", "imported.value_kusd").alias("mirror_ratio"),
    ).select(*keys, "source", "record.*", "mirror_ratio")
