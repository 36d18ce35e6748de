"""Loading raw balance lines: malformed lines, cell rules, year columns by name."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tradepanel.operators import cleaning
from tradepanel.plans import quantity
from tradepanel.sources import balance, csv_files
from tradepanel.sources.tables import CsvTables

HEAD = "areacode string, areaname string, comcode string, comname string, elecode string, " \
       "elename string, eleunit string"


def lines(spark, rows, years):
    schema = "file_name string, line_no int, " + HEAD + "".join(f", Y{y} string" for y in years)
    return spark.createDataFrame(rows, schema)


# Invented lines; the third is shifted one field right, the fourth has a padded code.
ODD_LINES = [
    ("a.csv", 1, "1", "alpha", "15", "wheat", "61", "Imports", "t", "10", " 40 ", "NA"),
    ("a.csv", 2, "2", "beta", "15", "wheat", "61", "Imports", "t", "12F", "...", "1e3"),
    ("a.csv", 3, "3", "gamma", " south", "15", "wheat", "61", "Imports", "t", "1", "2"),
    ("a.csv", 4, " 4 ", "delta", "15", "wheat", "61", "Imports", "t", ".5", "-2.", "Inf"),
    ("a.csv", 5, None, "none", "15", "wheat", "61", "Imports", "t", "1", "1", "1"),
    ("b.csv", 1, "1", "alpha", "15", "wheat", "61", "Imports", "t", "10.0", "40", "0x1F"),
    ("b.csv", 1, "1", "alpha", "15", "wheat", "61", "Imports", "t", "10.0", "40", "0x1F"),
    ("b.csv", 2, "2", "beta", "15", "wheat", "61", "Imports", "t", "", "NaN", "1,234"),
]


def test_observations_follow_cell_rules(spark):
    df = lines(spark, ODD_LINES, [1990, 1991, 1992])
    got = sorted(tuple(r) for r in balance.load_observations(df).collect())
    assert got == [
        (1, 15, 61, 1990, 10.0),
        (1, 15, 61, 1991, 40.0),
        (2, 15, 61, 1992, 1000.0),
        (4, 15, 61, 1990, 0.5),
        (4, 15, 61, 1991, -2.0),
    ]


def test_malformed_lines_are_quarantined_once(spark):
    df = lines(spark, ODD_LINES, [1990, 1991, 1992])
    got = sorted(tuple(r) for r in balance.malformed_lines(df).collect())
    assert got == [("a.csv", 3, "comcode"), ("a.csv", 5, "areacode")]


def test_year_columns_are_found_by_name_not_position(spark):
    # Same line with the year columns in another order: same observations.
    a = lines(spark, [("a.csv", 1, "1", "x", "15", "w", "61", "I", "t", "1", "2")], [1990, 1991])
    b = a.select(*[c for c in a.columns if not c.startswith("Y")], "Y1991", "Y1990")
    assert sorted(balance.load_observations(a).collect()) == sorted(
        balance.load_observations(b).collect())


def test_conflicting_values_stay_as_two_rows_and_are_reported(spark):
    df = lines(spark, [
        ("a.csv", 1, "229", "x", "15", "w", "61", "I", "t", "1"),
        ("b.csv", 1, "229", "x", "15", "w", "61", "I", "t", "2"),
    ], [1990])
    obs = balance.load_observations(df)
    assert obs.count() == 2
    dup = balance.duplicate_series_years(obs).collect()
    assert [(r.areacode, r.year, r.n_values) for r in dup] == [(229, 1990, 2)]


def test_dense_panel_fails_on_conflicting_series_year(spark):
    obs = spark.createDataFrame(
        [(1, 15, 61, 1990, 1.0), (1, 15, 61, 1990, 2.0)],
        "areacode int, comcode int, elecode int, year int, value double")
    with pytest.raises(Exception, match="conflicting values"):
        cleaning.densify_panel(obs, [1990]).collect()


def test_dense_panel_fills_axis_years_with_null(spark):
    obs = spark.createDataFrame(
        [(1, 15, 61, 1990, 1.0), (1, 15, 61, 1993, 4.0), (2, 15, 61, 1991, 5.0)],
        "areacode int, comcode int, elecode int, year int, value double")
    panel = cleaning.densify_panel(obs, [1990, 1991, 1993])
    got = sorted(tuple(r) for r in panel.collect())
    assert got == [
        (1, 15, 61, 1990, 1.0), (1, 15, 61, 1991, None), (1, 15, 61, 1993, 4.0),
        (2, 15, 61, 1990, None), (2, 15, 61, 1991, 5.0), (2, 15, 61, 1993, None),
    ]
    assert panel.where(F.col("year") == 1992).count() == 0


def test_balance_files_are_read_by_their_own_headers(spark, tmp_path):
    """Invented files: other years, a quoted name, a line too long and one too short."""
    head = "areacode,areaname,comcode,comname,elecode,elename,eleunit"
    (tmp_path / "a.csv").write_text(
        f'{head},Y1990,Y1991\n1,"Côte, ""north""",15,wheat,61,Imports,t,10,11\n'
        "2,beta,15,wheat,61,Imports,t,1,2,3\n3,gamma,15,wheat,61,Imports,t,1\nx,delta,15,wheat,61,Imports,t,1,2\n")
    (tmp_path / "b.csv").write_text(f"{head},Y1992\n1,alpha,15,wheat,61,Imports,t,12\n")
    df = csv_files.read_balance_csv(spark, str(tmp_path))
    assert sorted(tuple(r) for r in balance.load_observations(df).collect()) == [
        (1, 15, 61, 1990, 10.0), (1, 15, 61, 1991, 11.0), (1, 15, 61, 1992, 12.0)]
    assert 'Côte, "north"' in {r.areaname for r in df.collect()}
    assert [(r.file_name, r.areaname, r.reason) for r in balance.malformed_lines(df).collect()] == [
        ("a.csv", "delta", "areacode")]


def test_files_with_other_headers_are_written_in_one_pass(spark, tmp_path):
    """Invented lines: three files of different years take no more jobs than one file."""
    text = ("1", 'Côte, "north"', "15", "wheat", "61", None, "t")
    rows = [("c.csv", 2, *text, None, "5", None), ("c.csv", 1, *text, None, None, " 6 "), ("a.csv", 1, *text, "1", None, None),
            ("b.csv", 7, *text, None, "2,5", None), ("b.csv", 7, *text, None, "2,5", None)]

    def jobs(name, files):
        spark.sparkContext.setJobGroup(name, name)
        csv_files.write_balance_csv(lines(spark, files, [1990, 1991, 1992]), str(tmp_path / name))
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs("all", rows) <= jobs("one", rows[2:3])
    head, start = "areacode,areaname,comcode,comname,elecode,elename,eleunit", '1,"Côte, ""north""",15,wheat,61,,t'
    assert {path.parent.name: path.read_text() for path in (tmp_path / "all").glob("*/part-*")} == {
        "file_name=a.csv": f"{head},Y1990\n{start},1\n", "file_name=b.csv": f'{head},Y1991\n{start},"2,5"\n',
        "file_name=c.csv": f"{head},Y1991,Y1992\n{start},, 6 \n{start},5,\n"}


def test_lines_with_a_wrong_number_of_fields_are_kept_with_their_text(spark, tmp_path):
    """Invented files: a comma in an unquoted name, missing fields, a rejected line twice, quotes."""
    head = "areacode,areaname,comcode,comname,elecode,elename,eleunit"
    rejected = ["2,beta, south,15,wheat,61,Imports,t,1,2", "3,gamma,15", '4,"a,b",15,wheat,61,Imports,t,1,2,  ']
    good = '1,"Côte, ""north""",15,wheat,61,Imports,t,10,11'
    (tmp_path / "a.csv").write_text("\n".join([f"{head},Y1990,Y1991", good, *rejected, "", rejected[1]]) + "\n")
    (tmp_path / "b.csv").write_text(f"{head},Y1992\n{rejected[0]}\n1,alpha,15,wheat,61,Imports,t,12\n")
    found = {(r.file_name, r.line): (r.fields, r.expected, r.lines) for r in quantity.load_balance_csv(spark, str(tmp_path)).collect()}
    assert found == {
        ("a.csv", rejected[0]): (10, 9, 1), ("a.csv", rejected[1]): (3, 9, 2), ("a.csv", rejected[2]): (10, 9, 1),
        ("b.csv", rejected[0]): (10, 8, 1)}
    files = csv_files.read_balance_files(spark, str(tmp_path))
    assert files.rejected.count() == 5 and files.lines.count() == 2
    assert sorted(r.areaname for r in files.lines.select("areaname").collect()) == ['Côte, "north"', "alpha"]


def test_headers_are_read_without_the_data(spark, tmp_path):
    """The end of a packed file is cut off: its first line can be read, the whole file can't."""
    rng = random.Random(1)
    data = "".join(f"1,{rng.random()}\n" for _ in range(200_000)).encode()
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(f"areacode,{name}\n".encode() + data)[:-500_000])
    headers = csv_files.file_headers(spark, str(tmp_path))
    assert [(path.rsplit("/", 1)[1], header) for path, header in headers] == [("a.csv.gz", "areacode,a"), ("b.csv.gz", "areacode,b")]
    with pytest.raises(Exception, match="EOF|end of input|FAILED_READ_FILE"):
        spark.read.text(str(tmp_path)).agg(F.max("value")).collect()


def test_more_files_take_no_more_jobs_to_read_their_headers(spark, tmp_path):
    def jobs(count):
        folder = tmp_path / str(count)
        folder.mkdir()
        for number in range(count):
            (folder / f"{number}.csv").write_text(f"areacode,{number}\r\n1,2\r\n")
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
        headers = csv_files.file_headers(spark, str(folder))
        assert [header for _, header in headers] == [f"areacode,{number}" for number in range(count)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before

    assert jobs(5) == jobs(1)


def test_csv_tables_parse_balance_files_once(spark, tmp_path):
    (tmp_path / "balance_rows").mkdir()
    (tmp_path / "balance_rows" / "a.csv").write_text(
        "areacode,areaname,comcode,comname,elecode,elename,eleunit,Y1990\n1,alpha,15,wheat,61,Imports,t,10\n2,beta,15\n")
    tables = CsvTables(spark, str(tmp_path))
    for table in (tables.balance_rows, tables.rejected_lines):
        assert table.count() == 1
        assert table.inputFiles() and not any(path.endswith(".csv") for path in table.inputFiles())


def test_csv_tables_take_published_names_and_declared_types(spark, tmp_path):
    """Invented rows under the column names of the published files."""
    (tmp_path / "area_periods.csv").write_text(
        "Country Code,M49 Code,ISO3 Code,Country,Start Year,End Year\n1,051,ARM,Armenia,1992,\n")
    (tmp_path / "trade_flows.csv").write_text(
        "Nomenclature,ProductCode,ProductDescription,ReporterISO3,Year,PartnerISO3,PartnerName,TradeFlowName,"
        'TradeValue in 1000 USD,Quantity,QuantityToken,NetWeight in KGM\n'
        'H0,010110,"Horses, ""live""",ARM,2001,WLD,World,Import,0.30000000000000004,1e3,Kg,\n')
    tables = CsvTables(spark, str(tmp_path))
    assert tuple(tables.area_periods.first()) == (1, 51, "ARM", "Armenia", 1992, None)
    flow = tables.trade_flows.first()
    assert (flow.ProductCode, flow.ProductDescription) == ("010110", 'Horses, "live"')
    assert (flow.TradeValue1000USD, flow.Quantity, flow.NetWeightKGM) == (0.1 + 0.2, 1000.0, None)
