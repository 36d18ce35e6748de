"""Jobs over the trade extract: unit prices, the price report, checks and
import surges.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; the price report is also written as a CSV folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.config import StudyConfig
from tradepanel.functions.rules import surge_flag
from tradepanel.operators import aggregates, cleaning, groups, prices, reshape, windows
from tradepanel.plans.study import SurgeStudy
from tradepanel.session import fresh_folder
from tradepanel.sources import reports
from tradepanel.sources.tables import StudyTables

# The ten columns of the extract the price report reads.
PRICE_REPORT_COLUMNS = (
    "Nomenclature", "ProductCode", "ProductDescription", "ReporterISO3", "Year",
    "PartnerName", "TradeFlowName", "TradeValue1000USD", "Quantity", "NetWeightKGM",
)

PRICE_KEY = ("nomenclature", "product_code", "reporter_iso3", "partner_iso3", "year")
PRICE_SERIES = ("nomenclature", "product_code", "reporter_iso3", "partner_iso3")
REPORT_IDS = ("nomenclature", "product_code", "product_description", "reporter_iso3",
              "partner_name", "trade_flow")


def import_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unit import price in US dollars per tonne of every import row with a quantity."""
    rows = prices.import_rows(StudyTables(spark, folder).trade_flows)
    return rows.select(*PRICE_KEY, "trade_value_kusd", "quantity", "price_usd_per_tonne")


def price_measures_long(flows: DataFrame) -> DataFrame:
    """Four measure rows per distinct import row; NULL amounts kept."""
    rows = prices.import_rows(flows)
    return reshape.unpivot_measures(
        rows, [*REPORT_IDS, "partner_iso3", "year"], prices.PRICE_MEASURES)


def import_price_measures_long(spark: SparkSession, folder: str) -> DataFrame:
    """The price report before years are spread into columns."""
    long = price_measures_long(StudyTables(spark, folder).trade_flows)
    return long.select("nomenclature", "product_code", "reporter_iso3", "partner_iso3", "year",
                       "measure", "amount")


def price_table(flows: DataFrame) -> DataFrame:
    """Value, quantity, price and net weight per product, reporter and partner by year.

    The extract is cut to its ten report columns first; the pivot needs the
    list of years, a calendar-bounded handful read with one small aggregate.
    """
    flows = flows.select(*PRICE_REPORT_COLUMNS, F.lit(None).cast("string").alias("PartnerISO3"))
    long = price_measures_long(flows)
    years = sorted(r[0] for r in long.select("year").distinct().collect())
    return reshape.pivot_years(long, [*REPORT_IDS, "measure"], "amount", years)


def price_report(flows: DataFrame) -> DataFrame:
    """The price table sorted by flow, measure and product description, as written."""
    return reports.sort_report(price_table(flows), "trade_flow", "measure", "product_description")


def import_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """The price report, one column per year; written as ``imp_exp_prices_upd_2`` (NULL as NA),
    sorted by flow, measure and product description."""
    flows = StudyTables(spark, folder).trade_flows
    reports.write_report_csv(price_report(flows), fresh_folder(spark, "reports"),
                             "imp_exp_prices_upd_2")
    return price_table(flows)


def trade_flow_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows, conflicting duplicates, zero or missing quantities, non-kg units."""
    return prices.flow_problems(StudyTables(spark, folder).trade_flows_all_columns)


def trade_reporter_area_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade reporter with its rows and the official area of the same ISO3 code."""
    tables = StudyTables(spark, folder)
    return prices.reporter_areas(tables.trade_flows, tables.area_periods)


def mean_of_years_before(column: str, series: tuple[str, ...] = PRICE_SERIES) -> F.Column:
    """Mean over the three calendar years before in a series, NULL unless all are known.

    A range frame over the year holds exactly those years; equal values give themselves.
    """
    w = Window.partitionBy(*series).orderBy("year").rangeBetween(-3, -1)
    low, high = F.min(column).over(w), F.max(column).over(w)
    return F.when(F.count(column).over(w) == 3,
                  F.when(low == high, low).otherwise(F.sum(column).over(w) / F.lit(3.0)))


def unit_price_surges(spark: SparkSession, folder: str, ratio: float = 1.3) -> DataFrame:
    """Years whose unit price exceeds ``ratio`` times the mean of the three years before.

    Each series runs on its own calendar years, so a year without a row is a
    missing value.
    """
    rows = import_unit_prices(spark, folder)
    based = rows.select(*PRICE_KEY, "price_usd_per_tonne",
                        mean_of_years_before("price_usd_per_tonne").alias("roll_mean"))
    return based.withColumn(
        "surge", surge_flag("price_usd_per_tonne", F.col("roll_mean") * F.lit(ratio)))


def reporters_in_groups(tables: StudyTables) -> DataFrame:
    """reporter_iso3 and each country group its area belongs to; a table of fixed size."""
    members = groups.members(groups.group_membership(tables.area_groups), StudyConfig().curve_schemes)
    areas = tables.area_periods.where("iso3 is not null").select("areacode", F.col("iso3").alias("reporter_iso3"))
    return areas.join(members, "areacode").select("reporter_iso3", "group_name").distinct()


def import_surges_with_price_falls(spark: SparkSession, folder: str, ratio: float = 1.3) -> DataFrame:
    """Share of years with a price below its baseline, in surge and other years, per group.

    Series are imports from all partners together. A year counts where price and both
    baselines are known; it is a surge if the quantity exceeds ``ratio`` times its own.
    """
    rows = import_unit_prices(spark, folder).where(F.col("partner_iso3") == "WLD")
    based = rows.select("*", mean_of_years_before("quantity").alias("usual_quantity"),
                        mean_of_years_before("price_usd_per_tonne").alias("usual_price"))
    judged = based.dropna(subset=["price_usd_per_tonne", "usual_quantity", "usual_price"])
    surge = (F.col("quantity") > F.col("usual_quantity") * F.lit(ratio)).cast("int")
    counts = judged.groupBy("reporter_iso3", surge.alias("surge")).agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(F.col("price_usd_per_tonne") < F.col("usual_price")).alias("falls"))
    members = F.broadcast(reporters_in_groups(StudyTables(spark, folder)))
    totals = counts.join(members, "reporter_iso3").groupBy("group_name", "surge").agg(
        F.sum("judged").alias("judged"), F.sum("falls").alias("falls"))
    return totals.withColumn("fall_share", F.col("falls") / F.col("judged"))


def price_surge_frequency_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Share of judged unit-price years that surge, per country group of the reporter.

    The all-partner total holds the single partners' trade, so it is kept apart from
    them: partner_scope is ``world`` or ``bilateral``.
    """
    reporters = reporters_in_groups(StudyTables(spark, folder))
    scope = F.when(F.col("partner_iso3") == "WLD", "world").otherwise("bilateral")
    counts = unit_price_surges(spark, folder).groupBy("reporter_iso3", scope.alias("partner_scope")).agg(
        F.coalesce(F.sum("surge"), F.lit(0)).alias("surges"), F.count("surge").alias("eligible"))
    totals = counts.join(F.broadcast(reporters), "reporter_iso3").groupBy("group_name", "partner_scope").agg(
        F.sum("surges").cast("bigint").alias("surges"), F.sum("eligible").cast("bigint").alias("eligible"))
    return totals.where("eligible > 0").withColumn("frequency", F.col("surges") / F.col("eligible"))


def unit_price_quantiles_approx(spark: SparkSession, folder: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile unit price per product.

    ``percentile_approx`` keeps a mergeable sketch per product, so a product
    with a third of all rows is summarised map-side and never gathered whole.
    Its rank error is at most n / accuracy.
    """
    rows = import_unit_prices(spark, folder).where(F.col("price_usd_per_tonne").isNotNull())
    q = F.percentile_approx("price_usd_per_tonne", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("nomenclature", "product_code").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("nomenclature", "product_code", "n",
                      F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


TRADE_SERIES = ("ReporterISO3", "Nomenclature", "ProductCode")


def trade_import_surges_by_group(spark: SparkSession, folder: str,
                                 config: StudyConfig = StudyConfig()) -> DataFrame:
    """Group surge frequency under mean*1.3 of world-partner import quantities.

    The quantity series are densified over the years of the import rows, given
    the same lagged baseline as the balance panel, flagged, reduced to
    reporter level and only then mapped to areas and groups.
    """
    tables = StudyTables(spark, folder)
    flows = tables.trade_flows.distinct().where(
        (F.col("TradeFlowName") == "Import") & (F.col("PartnerISO3") == "WLD"))
    series = flows.select(*TRADE_SERIES, F.col("Year").cast("int").alias("year"),
                          F.col("Quantity").cast("double").alias("value"))
    years = cleaning.year_axis(series)
    panel = cleaning.densify_panel(series, years, TRADE_SERIES)
    based = windows.lagged_mean(panel, config.window, TRADE_SERIES)
    flags = based.select(
        "ReporterISO3",
        surge_flag("value", F.col("roll_mean") * F.lit(config.headline_ratio)).alias("surge"))
    per_reporter = aggregates.surge_counts(flags, ["ReporterISO3"])
    areas = tables.area_periods.where(F.col("iso3").isNotNull()).select(
        F.col("iso3").alias("ReporterISO3"), F.col("areacode").cast("int"))
    per_area = per_reporter.join(F.broadcast(areas), "ReporterISO3")
    members = groups.members(groups.group_membership(tables.area_groups), config.curve_schemes)
    rolled = per_area.join(F.broadcast(members), "areacode").groupBy("group_name").agg(
        F.sum("surges").cast("bigint").alias("surges"),
        F.sum("eligible").cast("bigint").alias("eligible"))
    return rolled.where(F.col("eligible") > 0).withColumn("frequency", aggregates.frequency())


def commodity_imports(tables: StudyTables) -> DataFrame:
    """Yearly import quantity per reporter, nomenclature and balance commodity, in kilograms.

    From all partners together. A product counts fully in each of its commodities; the
    quantity is NULL when that of any product is missing or in another unit.
    """
    known = F.when(F.col("QuantityToken") == "Kg", F.col("Quantity"))
    flows = tables.trade_flows.where("TradeFlowName = 'Import' and PartnerISO3 = 'WLD'").distinct()
    products = tables.product_commodities.distinct()
    return flows.select("ProductCode", "ReporterISO3", "Nomenclature", F.col("Year").alias("year"), known.alias("kg")).join(
        products, "ProductCode").groupBy("ReporterISO3", "Nomenclature", "comcode", "year").agg(
        F.when(F.count("kg") == F.count(F.lit(1)), F.sum("kg")).alias("quantity"))


def trade_balance_surge_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per commodity, how often surges in the trade extract and in the balances agree.

    Every import series of an area and commodity is paired with every balance series of
    both, year by year, where both can be judged under mean*1.3. Flags are counted per area,
    commodity and year on either side, and the pairs are products of these counts.
    """
    config = StudyConfig(commodities=None)
    tables = StudyTables(spark, folder)
    cell = ["areacode", "comcode", "year"]

    def counted(flags: DataFrame, flag: F.Column, name: str) -> DataFrame:
        return flags.groupBy(*cell).agg(F.count_if(flag).alias(f"{name}_surges"),
                                        F.count_if(~flag).alias(f"{name}_others"))

    usual = mean_of_years_before("quantity", ("ReporterISO3", "Nomenclature", "comcode"))
    areas = tables.area_periods.select("areacode", F.col("iso3").alias("ReporterISO3"))
    imports = commodity_imports(tables).withColumn("usual", usual).join(F.broadcast(areas), "ReporterISO3")
    traded = counted(imports, F.col("quantity") > F.col("usual") * F.lit(config.headline_ratio), "trade")
    balance = counted(SurgeStudy(spark, folder, config).headline_flags, F.col("ratio") == 1, "balance")
    pairs = {
        "both": F.col("trade_surges") * F.col("balance_surges"),
        "trade_only": F.col("trade_surges") * F.col("balance_others"),
        "balance_only": F.col("trade_others") * F.col("balance_surges"),
        "neither": F.col("trade_others") * F.col("balance_others"),
    }
    totals = traded.join(balance, cell).groupBy("comcode").agg(*(F.sum(n).alias(name) for name, n in pairs.items()))
    judged = sum((F.col(name) for name in pairs), F.lit(0).cast("bigint"))
    return totals.select("comcode", judged.alias("judged"), *pairs).where("judged > 0")
