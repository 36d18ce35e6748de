"""Jobs on two invented countries, small enough to work out every row by hand.

Wheat imports: Aland has a surge in 1995 (20 after 10, 10, 10). Beland has one in 1997
(20 after 5, 5, 5), known only from a file that arrived late.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from tradepanel.plans import quantity, run, trade

YEARS = range(1992, 1998)
LABELS = ("15", "wheat ", "61", "Imports", "t")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    text = "areacode string, areaname string, comcode string, comname string, elecode string, elename string, eleunit string"
    early, late = datetime(2017, 1, 1), datetime(2017, 9, 1)
    made = {
        "balance_rows": ([
            ("a.csv", early, 1, "1", "Aland", *LABELS, "10", "10", "10", "20", "10", "10"),
            ("a.csv", early, 2, "2", "Beland", *LABELS, "5", "5", "5", "5", "5", "..."),
            ("b.csv", late, 1, "2", "Beland", *LABELS, None, None, None, "5.0", "5", "20"),
        ], f"file_name string, file_time timestamp_ntz, line_no int, {text}, " + ", ".join(f"Y{year} string" for year in YEARS)),
        "commodity_pairs": ([(15, "Wheat", 61, "Imports")], "comcode int, comname string, elecode int, elename string"),
        "area_periods": ([(1, 10, "ALA", "Aland", None, None), (2, 20, "BEL", "Beland", 1990, None)],
                         "areacode int, m49_code int, iso3 string, country string, start_year int, end_year int"),
        "area_groups": ([(1, "LDC", None, None, None, None, "newGroup", "oldGroup", "Low", "Developing"), (2, None, None, None, None, "WTO", None, "oldGroup", "High", None)],
                        "Code int, LDC string, G33 string, SVE string, RAM string, WTO string, NewGroupOF92 string, OldGroupOF103 string, Income string, Development string"),
        "trade_flows": ([
            ("H0", "100110", "Wheat", "ALA", "Aland", year, "WLD", "World", "Import", value, kilograms, "Kg", kilograms)
            for year, value, kilograms in ((1995, 1.0, 2000.0), (1996, 3.0, 4000.0), (1997, 2.0, None))
        ], "Nomenclature string, ProductCode string, ProductDescription string, ReporterISO3 string, ReporterName string, Year int, PartnerISO3 string, "
           "PartnerName string, TradeFlowName string, TradeValue1000USD double, Quantity double, QuantityToken string, NetWeightKGM double"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns, where="true"):
    return sorted((tuple(row) for row in df.where(where).select(*columns or df.columns).collect()), key=repr)


def test_dimensions_and_wide_panel(spark, tables):
    assert rows(quantity.commodity_dimension(spark, tables)) == [(15, 61, "wheat", "Imports", "t")]
    assert rows(quantity.panel_wide_by_year(spark, tables)) == [
        (1, 15, 61, 10.0, 10.0, 10.0, 20.0, 10.0, 10.0), (2, 15, 61, 5.0, 5.0, 5.0, 5.0, 5.0, 20.0)]


def test_unlagged_baseline(spark, tables):
    found = quantity.rolling_stats_current(spark, tables)
    assert rows(found, "year", "roll_mean3", where="areacode = 2") == [
        (1992, None), (1993, None), (1994, 5.0), (1995, 5.0), (1996, 5.0), (1997, 10.0)]
    assert found.where("areacode = 2 and year = 1997").first().roll_sd3 == pytest.approx(50 ** 0.5)


def test_curves_by_group_and_commodity(spark, tables):
    at = "rule in ('mean*1.3', 'mean*2')"
    assert rows(quantity.surge_frequency_by_group_commodity(spark, tables), "group_name", "comname", "rule", "surges", "eligible", where=at) == [
        ("LDC", "wheat", "mean*1.3", 1, 3), ("LDC", "wheat", "mean*2", 0, 3), ("WTO", "wheat", "mean*1.3", 1, 3), ("WTO", "wheat", "mean*2", 1, 3),
        ("newGroup", "wheat", "mean*1.3", 1, 3), ("newGroup", "wheat", "mean*2", 0, 3), ("oldGroup", "wheat", "mean*1.3", 2, 6), ("oldGroup", "wheat", "mean*2", 1, 6)]
    assert rows(quantity.surge_frequency_curve_approx(spark, tables), "eligible", "surges", "frequency", where="rule = 'mean*2' and group_name = 'oldGroup'") == [
        (6, 1, pytest.approx(1 / 6))]
    assert rows(quantity.group_rollup_generic(spark, tables), "scheme", "year", "surges", "eligible", where="group_name = 'oldGroup' and year >= 1994") == [
        ("OldGroupOF103", 1994, 0, 0), ("OldGroupOF103", 1995, 1, 2), ("OldGroupOF103", 1996, 0, 2), ("OldGroupOF103", 1997, 1, 2)]


def test_a_late_file_reveals_a_surge(spark, tables):
    assert rows(quantity.surge_revisions_by_late_files(spark, tables)) == [(2, 15, 61, 1997, None, 20.0, 5.0, 5.0, None, 1)]


def test_price_reports(spark, tables):
    found = trade.import_price_table(spark, tables)
    assert found.columns[-3:] == ["measure", "1995", "1996"]  # 1997 has no quantity
    values = [tuple(row)[-2:] for row in found.collect()]
    assert len(values) == 4 and (1.0, 3.0) in values and (500.0, 750.0) in values
    assert rows(trade.unit_price_quantiles_approx(spark, tables)) == [("H0", "100110", 2, 500.0, 500.0, 750.0)]


def test_labelled_reports_keep_rows_and_surges(spark, tables):
    found = quantity.labelled_surge_reports(spark, tables)
    for report, job in (("surges_countries_by_periods", quantity.country_surges_by_period), ("surges_regions_by_periods", quantity.regional_surges_by_period),
                        ("surges_regions_by_years", quantity.regional_surges_by_year)):
        got, want = found.where(found.report == report), job(spark, tables)
        assert got.count() == want.count() and got.agg({"surges": "sum"}).first() == want.agg({"surges": "sum"}).first()
    assert rows(found, "place", "comname", "period", "surges", where="report like '%countries%' and rule = 'mean*1.3'") == [
        ("Aland", "wheat", "1992/96", 1), ("Aland", "wheat", "1997/97", 0), ("Beland", "wheat", "1992/96", 0), ("Beland", "wheat", "1997/97", 1)]


def test_whole_run_and_its_restart(spark, tables, tmp_path):
    """Totals by hand: 12 cells with data, 201 rules each, and prices of two years."""
    first = rows(run.run_study(run.StudyTables(spark, tables), out=str(tmp_path), run_date="2017-12-31", with_prices=True))
    totals = {report: (count, total) for report, count, total in first}
    assert totals["quantityDataAvailability"] == (2, 12.0)
    assert totals["surges_calculations_by_year"][0] == 2 * 6 * 201
    assert totals["surges_by_country_year"][0] == 2 * 6 * 201 * 5
    assert totals["imp_exp_prices_upd_2"][0] == 4
    written = sorted(tmp_path.rglob("part-*"))
    assert rows(run.run_study(run.StudyTables(spark, tables), out=str(tmp_path), run_date="2017-12-31", with_prices=True)) == first
    assert sorted(tmp_path.rglob("part-*")) == written
