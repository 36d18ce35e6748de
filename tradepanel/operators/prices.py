"""Trade-extract operators: import rows, unit prices and extract validation.

A trade extract has one row per nomenclature, product, reporter, partner, flow
and year. Everything here is a filter, a projection or one aggregate keyed by
product or reporter, so it runs as native expressions with partial
aggregation; nothing is collected except the list of years a pivot needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The key of a trade row: rows equal on these describe one flow in one year.
FLOW_KEY = ("Nomenclature", "ProductCode", "ReporterISO3", "PartnerISO3", "TradeFlowName", "Year")

# The four measures of the price report, in report order, with their source.
PRICE_MEASURES = {
    "trade_value_kusd": "trade_value_kusd",
    "quantity": "quantity",
    "price_usd_per_tonne": "price_usd_per_tonne",
    "net_weight_kg": "net_weight_kg",
}


def filter_import_flows(flows: DataFrame, flow: str = "Import") -> DataFrame:
    """Rows of one flow (exact text) that carry a quantity; zero passes."""
    return flows.where((F.col("TradeFlowName") == flow) & F.col("Quantity").isNotNull())


def unit_price(value: Column | str = "TradeValue1000USD",
               quantity: Column | str = "Quantity") -> Column:
    """US dollars per tonne from thousands of dollars over kilograms.

    Divides first, then scales by 10^6; a zero quantity gives NULL, never an
    infinity.
    """
    value = F.col(value) if isinstance(value, str) else value
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.try_divide(value, F.nullif(quantity, F.lit(0.0))) * F.lit(1000000.0)


def import_rows(flows: DataFrame, flow: str = "Import") -> DataFrame:
    """Distinct import rows with a quantity, renamed to report names, with unit price."""
    rows = filter_import_flows(flows, flow).distinct()
    return rows.select(
        F.col("Nomenclature").alias("nomenclature"),
        F.col("ProductCode").alias("product_code"),
        F.col("ProductDescription").alias("product_description"),
        F.col("ReporterISO3").alias("reporter_iso3"),
        F.col("PartnerISO3").alias("partner_iso3"),
        F.col("PartnerName").alias("partner_name"),
        F.col("TradeFlowName").alias("trade_flow"),
        F.col("Year").cast("int").alias("year"),
        F.col("TradeValue1000USD").cast("double").alias("trade_value_kusd"),
        F.col("Quantity").cast("double").alias("quantity"),
        unit_price().alias("price_usd_per_tonne"),
        F.col("NetWeightKGM").cast("double").alias("net_weight_kg"),
    )


def flow_problems(flows: DataFrame, key=FLOW_KEY, unit: str = "Kg") -> DataFrame:
    """Counts of the five problem types of a trade extract, zero counts included.

    Exact repeats collapse in one aggregate over all columns (copies counted),
    the distinct rows then group by key, and a last global aggregate of a few
    numbers per key gives the totals. Every step combines map-side.
    """
    q = F.col("Quantity")
    rows = flows.groupBy(*flows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
        F.count(F.when(q.isNull(), 1)).alias("missing_quantity"),
        F.count(F.when(q == 0, 1)).alias("zero_quantity"),
        F.count(F.when(q.isNotNull() & ~F.coalesce(F.col("QuantityToken") == unit, F.lit(False)), 1))
        .alias("non_kg_unit"),
    )
    totals = per_key.agg(
        F.sum("repeated_row").alias("repeated_row"),
        F.sum(F.when(F.col("versions") > 1, F.col("versions"))).alias("conflicting_key"),
        *[F.sum(p).alias(p) for p in ("missing_quantity", "zero_quantity", "non_kg_unit")],
    )
    problems = ("repeated_row", "conflicting_key", "missing_quantity", "zero_quantity", "non_kg_unit")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("problem"),
                 F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias("rows"))
        for p in problems
    ])))


def reporter_areas(flows: DataFrame, area_periods: DataFrame) -> DataFrame:
    """Each reporter with its row count and the official area of the same ISO3 code."""
    counts = flows.groupBy(F.col("ReporterISO3").alias("reporter_iso3")).agg(
        F.count(F.lit(1)).alias("rows"))
    codes = area_periods.where(F.col("iso3").isNotNull()).select(
        F.col("iso3").alias("reporter_iso3"), F.col("areacode").cast("int"))
    # The official area list has a fixed size.
    return counts.join(F.broadcast(codes), "reporter_iso3", "left")
