"""Plain SQL statements of what the trade price jobs return, over the table
trade_flows: an independent description to test the Spark jobs against on
small data (it runs on DuckDB)."""

from tradepanel.plans.quantity_sql import HEADLINE_FLAGS_SQL, MEMBERSHIP_SQL, OBSERVATION_HISTORY_SQL

# Unit price in US dollars per tonne of every distinct import row with a quantity.
UNIT_PRICES_SQL = """
SELECT DISTINCT
    Nomenclature AS nomenclature, ProductCode AS product_code,
    ReporterISO3 AS reporter_iso3, PartnerISO3 AS partner_iso3, Year AS year,
    TradeValue1000USD AS trade_value_kusd, Quantity AS quantity,
    CASE WHEN Quantity <> 0 THEN TradeValue1000USD / Quantity * 1000000 END
        AS price_usd_per_tonne
FROM trade_flows
WHERE TradeFlowName = 'Import' AND Quantity IS NOT NULL
"""

# Four measure rows per distinct import row with a quantity; NULL amounts kept.
PRICE_MEASURES_LONG_SQL = f"""
WITH p AS ({UNIT_PRICES_SQL.replace("SELECT DISTINCT", "SELECT DISTINCT NetWeightKGM AS net_weight_kg,", 1)})
SELECT nomenclature, product_code, reporter_iso3, partner_iso3, year, measure, amount
FROM p, LATERAL (VALUES ('trade_value_kusd', trade_value_kusd), ('quantity', quantity),
                        ('price_usd_per_tonne', price_usd_per_tonne),
                        ('net_weight_kg', net_weight_kg)) m(measure, amount)
"""

# Unit-price surges: price above 1.3 times the mean of the three preceding years.
UNIT_PRICE_SURGES_SQL = f"""
WITH p AS ({UNIT_PRICES_SQL}),
spans AS (
    SELECT nomenclature, product_code, reporter_iso3, partner_iso3,
           min(year) AS y0, max(year) AS y1
    FROM p GROUP BY ALL
),
axis AS (
    SELECT s.nomenclature, s.product_code, s.reporter_iso3, s.partner_iso3, y.year
    FROM spans s, LATERAL (SELECT range AS year FROM range(s.y0, s.y1 + 1)) y
),
dense AS (
    SELECT a.*, p.price_usd_per_tonne, p.year IS NOT NULL AS present
    FROM axis a LEFT JOIN p USING (nomenclature, product_code, reporter_iso3, partner_iso3, year)
),
w AS (
    SELECT *,
        count(price_usd_per_tonne) OVER prev AS n_prev,
        avg(price_usd_per_tonne) OVER prev AS mean3,
        min(price_usd_per_tonne) OVER prev AS lo,
        max(price_usd_per_tonne) OVER prev AS hi
    FROM dense
    WINDOW prev AS (PARTITION BY nomenclature, product_code, reporter_iso3, partner_iso3
                    ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT nomenclature, product_code, reporter_iso3, partner_iso3, CAST(year AS INTEGER) AS year,
       price_usd_per_tonne, roll_mean,
       CAST(price_usd_per_tonne > roll_mean * 1.3 AS INTEGER) AS surge
FROM (SELECT *, CASE WHEN n_prev = 3 THEN CASE WHEN lo = hi THEN lo ELSE mean3 END END
                AS roll_mean FROM w)
WHERE present
"""

# Row counts of each trade reporter and the official area with its three-letter code.
REPORTER_AREA_MATCH_SQL = """
SELECT t.ReporterISO3 AS reporter_iso3, t.rows, a.areacode
FROM (SELECT ReporterISO3, count(*) AS rows FROM trade_flows GROUP BY ReporterISO3) t
LEFT JOIN area_periods a ON a.iso3 = t.ReporterISO3
"""

# Problem counts of a trade extract; every problem type appears.
TRADE_FLOW_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trade_flows),
keys AS (
    SELECT Nomenclature, ProductCode, ReporterISO3, PartnerISO3, TradeFlowName, Year,
           count(*) AS n
    FROM d GROUP BY ALL
)
SELECT 'repeated_row' AS problem, (SELECT count(*) FROM trade_flows) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'conflicting_key', (SELECT coalesce(sum(n), 0) FROM keys WHERE n > 1)
UNION ALL SELECT 'missing_quantity', (SELECT count(*) FROM d WHERE Quantity IS NULL)
UNION ALL SELECT 'zero_quantity', (SELECT count(*) FROM d WHERE Quantity = 0)
UNION ALL SELECT 'non_kg_unit',
    (SELECT count(*) FROM d WHERE Quantity IS NOT NULL AND coalesce(QuantityToken, '') <> 'Kg')
"""

# Group frequency under mean*1.3 of world-partner import quantities.
TRADE_IMPORT_SURGES_SQL = """
WITH rows AS (
    SELECT DISTINCT ReporterISO3, Nomenclature, ProductCode, Year AS year, Quantity AS value
    FROM (SELECT DISTINCT * FROM trade_flows)
    WHERE TradeFlowName = 'Import' AND PartnerISO3 = 'WLD'
),
axis AS (SELECT DISTINCT year FROM rows),
series AS (SELECT DISTINCT ReporterISO3, Nomenclature, ProductCode FROM rows),
dense AS (
    SELECT s.*, a.year, r.value
    FROM series s CROSS JOIN axis a
    LEFT JOIN rows r ON r.ReporterISO3 = s.ReporterISO3 AND r.Nomenclature = s.Nomenclature
                    AND r.ProductCode = s.ProductCode AND r.year = a.year
),
based AS (
    SELECT *,
        CASE WHEN count(value) OVER w = 3 THEN
             CASE WHEN min(value) OVER w = max(value) OVER w THEN min(value) OVER w
                  ELSE avg(value) OVER w END END AS roll_mean
    FROM dense
    WINDOW w AS (PARTITION BY ReporterISO3, Nomenclature, ProductCode ORDER BY year
                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
members AS (
    SELECT DISTINCT CAST(Code AS INTEGER) AS areacode, trim(cell) AS group_name
    FROM (UNPIVOT (SELECT Code, LDC, G33, SVE, RAM, WTO, NewGroupOF92, OldGroupOF103
                   FROM area_groups)
          ON COLUMNS(lambda c: c <> 'Code') INTO NAME scheme VALUE cell)
    WHERE trim(cell) <> ''
)
SELECT m.group_name, coalesce(sum(CAST(b.value > b.roll_mean * 1.3 AS INTEGER)), 0) AS surges,
       count(CAST(b.value > b.roll_mean * 1.3 AS INTEGER)) AS eligible,
       coalesce(sum(CAST(b.value > b.roll_mean * 1.3 AS INTEGER)), 0)
           / count(CAST(b.value > b.roll_mean * 1.3 AS INTEGER)) AS frequency
FROM based b
JOIN area_periods a ON a.iso3 = b.ReporterISO3
JOIN members m ON m.areacode = a.areacode
GROUP BY m.group_name
HAVING count(CAST(b.value > b.roll_mean * 1.3 AS INTEGER)) > 0
"""

# Share of judged unit-price years that surge, per country group of the reporter;
# the all-partner total apart from the single partners.
PRICE_SURGE_FREQUENCY_SQL = f"""
WITH s AS ({UNIT_PRICE_SURGES_SQL}),
members AS (
    SELECT DISTINCT a.iso3, m.group_name
    FROM ({MEMBERSHIP_SQL}) m JOIN area_periods a ON a.areacode = m.areacode
    WHERE lower(m.scheme) IN ('ldc', 'g33', 'sve', 'ram', 'wto', 'newgroupof92', 'oldgroupof103')
)
SELECT m.group_name, CASE WHEN s.partner_iso3 = 'WLD' THEN 'world' ELSE 'bilateral' END AS partner_scope,
       coalesce(sum(s.surge), 0) AS surges, count(s.surge) AS eligible,
       coalesce(sum(s.surge), 0) / count(s.surge) AS frequency
FROM s JOIN members m ON m.iso3 = s.reporter_iso3
GROUP BY ALL HAVING count(s.surge) > 0
"""

# Years with a price below its three-year baseline, in import surge and other years,
# per country group of the reporter; each year looks its three predecessors up.
PRICE_FALLS_SQL = f"""
WITH p AS (SELECT * FROM ({UNIT_PRICES_SQL}) WHERE partner_iso3 = 'WLD'),
based AS (
    SELECT a.reporter_iso3, a.quantity, a.price_usd_per_tonne AS price,
           CASE WHEN min(b.quantity) = max(b.quantity) THEN min(b.quantity) ELSE avg(b.quantity) END AS usual_quantity,
           CASE WHEN min(b.price_usd_per_tonne) = max(b.price_usd_per_tonne) THEN min(b.price_usd_per_tonne)
                ELSE avg(b.price_usd_per_tonne) END AS usual_price
    FROM p a JOIN p b ON a.nomenclature = b.nomenclature AND a.product_code = b.product_code
        AND a.reporter_iso3 = b.reporter_iso3 AND b.year BETWEEN a.year - 3 AND a.year - 1
    WHERE a.price_usd_per_tonne IS NOT NULL
    GROUP BY a.nomenclature, a.product_code, a.reporter_iso3, a.year, a.quantity, a.price_usd_per_tonne
    HAVING count(b.quantity) = 3 AND count(b.price_usd_per_tonne) = 3
),
members AS (
    SELECT DISTINCT a.iso3, m.group_name
    FROM ({MEMBERSHIP_SQL}) m JOIN area_periods a ON a.areacode = m.areacode
    WHERE lower(m.scheme) IN ('ldc', 'g33', 'sve', 'ram', 'wto', 'newgroupof92', 'oldgroupof103')
)
SELECT m.group_name, CAST(quantity > usual_quantity * CAST(1.3 AS DOUBLE) AS INTEGER) AS surge, count(*) AS judged,
       count(*) FILTER (price < usual_price) AS falls, count(*) FILTER (price < usual_price) / count(*) AS fall_share
FROM based JOIN members m ON m.iso3 = reporter_iso3
GROUP BY ALL
"""

# Balance rows of all listed pairs with their flag under mean*1.3.
ALL_PAIRS_FLAGS_SQL = HEADLINE_FLAGS_SQL.replace(
    "WHERE comcode IN (15, 56, 31, 236, 201, 204, 203, 207, 257, 1213)", "")

# Pairs of an import series and a balance series of one area and commodity, by which of
# the two surges in a year; each year looks its three predecessors up.
SURGE_AGREEMENT_SQL = f"""
WITH flows AS (
    SELECT DISTINCT * FROM trade_flows WHERE TradeFlowName = 'Import' AND PartnerISO3 = 'WLD'
),
imports AS (
    SELECT ReporterISO3, Nomenclature, p.comcode, Year AS year,
           CASE WHEN bool_and(coalesce(Quantity IS NOT NULL AND QuantityToken = 'Kg', false))
                THEN sum(Quantity) END AS quantity
    FROM flows JOIN (SELECT DISTINCT * FROM product_commodities) p USING (ProductCode)
    GROUP BY ALL
),
traded AS (
    SELECT a.ReporterISO3, a.comcode, a.year, a.quantity > CAST(1.3 AS DOUBLE) * CASE
               WHEN min(b.quantity) = max(b.quantity) THEN min(b.quantity) ELSE avg(b.quantity) END AS surge
    FROM imports a JOIN imports b ON a.ReporterISO3 = b.ReporterISO3 AND a.Nomenclature = b.Nomenclature
        AND a.comcode = b.comcode AND b.year BETWEEN a.year - 3 AND a.year - 1
    WHERE a.quantity IS NOT NULL
    GROUP BY a.ReporterISO3, a.Nomenclature, a.comcode, a.year, a.quantity
    HAVING count(b.quantity) = 3
)
SELECT t.comcode, count(*) AS judged, count(*) FILTER (t.surge AND f.ratio = 1) AS both,
       count(*) FILTER (t.surge AND f.ratio = 0) AS trade_only,
       count(*) FILTER (NOT t.surge AND f.ratio = 1) AS balance_only,
       count(*) FILTER (NOT t.surge AND f.ratio = 0) AS neither
FROM traded t
JOIN area_periods a ON a.iso3 = t.ReporterISO3
JOIN ({ALL_PAIRS_FLAGS_SQL}) f ON f.areacode = a.areacode AND f.comcode = t.comcode AND f.year = t.year
WHERE f.ratio IS NOT NULL
GROUP BY t.comcode
"""

# Imports per surge of the balances and supplier, in the surge year and a third of the three before.
SUPPLIERS_SQL = f"""
WITH surges AS (SELECT DISTINCT areacode, comcode, year FROM ({ALL_PAIRS_FLAGS_SQL}) WHERE ratio = 1),
flows AS (
    SELECT a.areacode, p.comcode, f.Year AS year, f.Nomenclature AS nomenclature, f.PartnerISO3 AS partner_iso3, f.TradeValue1000USD AS v
    FROM (SELECT DISTINCT * FROM trade_flows) f
    JOIN (SELECT DISTINCT * FROM product_commodities) p ON p.ProductCode = f.ProductCode
    JOIN area_periods a ON a.iso3 = f.ReporterISO3
    WHERE f.TradeFlowName = 'Import' AND f.PartnerISO3 <> 'WLD'
),
sums AS (
    SELECT s.areacode, s.comcode, s.year, f.nomenclature, f.partner_iso3,
           coalesce(sum(f.v) FILTER (f.year = s.year), 0) AS value_kusd, coalesce(sum(f.v) FILTER (f.year < s.year), 0) / 3 AS baseline_kusd
    FROM surges s JOIN flows f ON f.areacode = s.areacode AND f.comcode = s.comcode AND f.year BETWEEN s.year - 3 AND s.year
    GROUP BY ALL
)
SELECT *, value_kusd / nullif(sum(value_kusd) OVER w, 0) AS share, baseline_kusd / nullif(sum(baseline_kusd) OVER w, 0) AS baseline_share
FROM sums WINDOW w AS (PARTITION BY areacode, comcode, year, nomenclature)
"""

# Years of import series (production left out) by surge and by production below its three years before.
PRODUCTION_FALLS_SQL = f"""
WITH made AS (SELECT areacode, comcode, year, value FROM ({OBSERVATION_HISTORY_SQL}) WHERE valid_to IS NULL AND elecode = 51),
usual AS (
    SELECT a.areacode, a.comcode, a.year, a.value,
           CASE WHEN min(b.value) = max(b.value) THEN min(b.value) ELSE avg(b.value) END AS before
    FROM made a JOIN made b ON b.areacode = a.areacode AND b.comcode = a.comcode AND b.year BETWEEN a.year - 3 AND a.year - 1
    GROUP BY ALL HAVING count(*) = 3
),
members AS (
    SELECT DISTINCT areacode, group_name FROM ({MEMBERSHIP_SQL})
    WHERE lower(scheme) IN ('ldc', 'g33', 'sve', 'ram', 'wto', 'newgroupof92', 'oldgroupof103')
)
SELECT m.group_name, f.ratio AS surge, count(*) AS judged, count(*) FILTER (u.value < u.before) AS falls,
       count(*) FILTER (u.value < u.before) / count(*) AS fall_share
FROM ({ALL_PAIRS_FLAGS_SQL.replace("FROM commodity_pairs", "FROM commodity_pairs WHERE elecode <> 51")}) f
JOIN usual u ON u.areacode = f.areacode AND u.comcode = f.comcode AND u.year = f.year
JOIN members m ON m.areacode = f.areacode
WHERE f.ratio IS NOT NULL GROUP BY ALL
"""

# Import records between listed areas, and export records where there is none.
FILLED_IMPORTS_SQL = """
WITH listed AS (SELECT DISTINCT iso3 FROM area_periods WHERE iso3 IS NOT NULL),
i AS (
    SELECT DISTINCT Nomenclature AS n, ProductCode AS p, ReporterISO3 AS importer, PartnerISO3 AS exporter, Year AS y, TradeValue1000USD AS v, Quantity AS q, QuantityToken AS u
    FROM trade_flows WHERE TradeFlowName = 'Import' AND ReporterISO3 IN (FROM listed) AND PartnerISO3 IN (FROM listed)
),
e AS (
    SELECT DISTINCT Nomenclature AS n, ProductCode AS p, PartnerISO3 AS importer, ReporterISO3 AS exporter, Year AS y, TradeValue1000USD AS v, Quantity AS q, QuantityToken AS u
    FROM trade_flows WHERE TradeFlowName = 'Export' AND ReporterISO3 IN (FROM listed) AND PartnerISO3 IN (FROM listed)
)
SELECT n AS nomenclature, p AS product_code, importer AS importer_iso3, exporter AS exporter_iso3, y AS year,
       CASE WHEN i.v IS NULL THEN 'export' ELSE 'import' END AS source,
       CASE WHEN i.v IS NULL THEN e.v ELSE i.v END AS value_kusd, CASE WHEN i.v IS NULL THEN e.q ELSE i.q END AS quantity,
       CASE WHEN i.v IS NULL THEN e.u ELSE i.u END AS quantity_unit, e.v / nullif(i.v, 0) AS mirror_ratio
FROM i FULL JOIN e USING (n, p, importer, exporter, y)
"""
