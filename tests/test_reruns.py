"""Reruns and restarts: reports follow their inputs, numbers survive the text, and a
stream that stops in the middle of a batch ends as if it had not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tradepanel.config import StudyConfig
from tradepanel.operators import cleaning
from tradepanel.plans import quantity, run
from tradepanel.plans import study as study_plan
from tradepanel.plans.study import SurgeStudy
from tradepanel.sources import balance, store
from tradepanel.sources.tables import StudyTables, read_table
from tradepanel.streaming import study as streaming


def test_report_numbers_read_back_exactly(spark):
    numbers = [8.16496580927726, 1.5e-13, 1e27, 10000000.0, 1.3, -0.25, 0.0, 0.1 + 0.2, None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i int, x double")
    texts = {r.i: r.text for r in df.select("i", run.plain_number(F.col("x")).alias("text")).collect()}
    assert [None if texts[i] is None else float(texts[i]) for i in range(len(numbers))] == numbers
    assert (texts[3], texts[4]) == ("10000000", "1.3")


def test_fingerprint_follows_rows_not_their_order(spark, tiny):
    class Changed(StudyTables):
        change = staticmethod(lambda lines: lines)

        @property
        def balance_rows(self):
            return self.change(super().balance_rows)

    def digest(change):
        Changed.change = staticmethod(change)
        return run.fingerprint(Changed(spark, tiny), StudyConfig(), False)

    same = digest(lambda lines: lines)
    assert same == digest(lambda lines: lines.repartition(3).orderBy("line_no"))
    assert same != digest(lambda lines: lines.where("line_no > 1"))


def assert_equals_batch_jobs(spark, study, tables):
    for got, want in (
        (study.flags(), quantity.surge_flags_fixture_rules(spark, tables)),
        (study.frequency_by_group(), quantity.surge_frequency_by_group(spark, tables)),
        (study.availability(), quantity.availability_long(SurgeStudy(spark, tables))),
    ):
        assert_same_rows(rows_of(got, got.columns), rows_of(want, got.columns))


@pytest.mark.parametrize("stop_at", ["flags", "surge_runs", "generations"])
def test_stream_stopped_between_merge_and_outputs(spark, tiny, tmp_path, monkeypatch, stop_at):
    """A late batch that stops before, in the middle of or after its outputs, then runs again."""
    lines = read_table(spark, tiny, "balance_rows")
    late = F.col("file_name").contains("2017")
    study = streaming.StreamingStudy(spark, str(tmp_path / "state"), tiny)
    study.process_batch(lines.where(~late), 0)

    def stop(changes):
        raise InterruptedError

    with monkeypatch.context() as patch:
        if stop_at != "generations":
            patch.setitem(study.builders, stop_at, stop)
            with pytest.raises(InterruptedError):
                study.process_batch(lines.where(late), 1)
        else:
            study.process_batch(lines.where(late), 1)
    study.process_batch(lines.where(late), 1)
    assert_equals_batch_jobs(spark, study, tiny)


def test_late_values_change_their_year_and_the_next_three(spark, tiny, tmp_path):
    """One series gets its values of 2000 and 2002 late; every other line arrives twice."""
    lines = read_table(spark, tiny, "balance_rows")
    whole = SurgeStudy(spark, tiny).cleaned.groupBy(*streaming.SERIES).agg(F.collect_set("year").alias("years"))
    series = tuple(whole.where(F.array_contains("years", 2000) & F.array_contains("years", 2002)).orderBy(*streaming.SERIES).first()[:3])
    is_late = F.lit(True)
    for name, code in zip(streaming.SERIES, series):
        is_late = is_late & (F.coalesce(F.trim(name), F.lit("")) == str(code))
    early = lines.withColumns({year: F.when(~is_late, F.col(year)) for year in ("Y2000", "Y2002")})

    study = streaming.StreamingStudy(spark, str(tmp_path / "state"), tiny)
    study.process_batch(early, 0)
    study.process_batch(lines, 1)
    assert study.generation()[0] == 0
    written = study.output("flags").where("batch = 1").select(*streaming.SERIES, "year").collect()
    assert {tuple(row) for row in written} == {(*series, year) for year in range(2000, 2006)}
    assert_equals_batch_jobs(spark, study, tiny)


def test_a_batch_reads_only_the_parts_of_its_commodities(spark, tiny, tmp_path):
    lines, out = read_table(spark, tiny, "balance_rows"), str(tmp_path / "observations")
    store.merge_lines(lines, out, str(tmp_path / "quarantine"))
    wheat = lines.where("trim(comcode) = '15'")
    assert store.merge_lines(wheat, out, str(tmp_path / "quarantine"), 1) == [15]
    rows = store.new_observations(balance.load_observations(wheat), out, [15])
    assert rows.isEmpty() and spark.read.parquet(out).where("batch = 1").isEmpty()
    stored = store.read_parts(spark, out, [15])
    assert all("/part=15/" in row[0] for row in stored.select(F.input_file_name()).distinct().collect())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [(part" in plan, plan


def test_a_merge_shuffles_each_observation_once(spark, tiny, tmp_path):
    lines, out = read_table(spark, tiny, "balance_rows"), str(tmp_path / "observations")
    parts = store.merge_lines(lines, out, str(tmp_path / "quarantine"))
    rows = store.new_observations(balance.load_cells(lines), out, parts)
    assert rows.isEmpty()
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_a_merge_shuffles_lines_not_their_cells(spark, tiny, tmp_path, monkeypatch):
    lines, out, merged = read_table(spark, tiny, "balance_rows"), str(tmp_path / "observations"), []
    whole = store.new_observations

    def watched(batch, path, parts, bits, partitions):
        merged.append((whole(batch, path, parts, bits, partitions), partitions))
        return merged[-1][0]

    monkeypatch.setattr(store, "new_observations", watched)
    monkeypatch.setattr(store, "LINES_OF_A_TASK", 10)
    store.merge_lines(lines, out, str(tmp_path / "quarantine"))
    rows, partitions = merged[0]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange ")  # the shuffle comes first, further down
    assert partitions == -(-balance.well_formed(lines).count() // 10)
    want = balance.load_observations(lines)
    assert_same_rows(rows_of(spark.read.parquet(out), want.columns), rows_of(want, want.columns))


def test_a_merge_leaves_other_stored_series_alone(spark, tiny):
    stored = balance.load_observations(read_table(spark, tiny, "balance_rows"))
    series = stored.select(*streaming.SERIES).distinct().orderBy(*streaming.SERIES).limit(3)
    found = store.of_series(stored, store.series_bits(series))
    want = stored.join(series, streaming.SERIES, "left_semi")
    assert_same_rows(rows_of(found, stored.columns), rows_of(want, stored.columns))


def test_a_merge_leaves_other_years_of_its_series_alone(spark, tiny):
    """Lines with cells from 2005 on meet no stored observation from before."""
    lines = read_table(spark, tiny, "balance_rows")
    stored = balance.load_observations(lines)
    late = lines.where(F.col("file_name").contains("2005_2017"))
    codes = [balance.parse_code(code).alias(code) for code in streaming.SERIES]
    years = [name for name, _ in balance.named_years(lines)]
    found = store.of_series(stored, store.series_bits(balance.well_formed(late).select(*codes, *years)))
    assert found.agg(F.min("year")).first()[0] == 2005 and stored.agg(F.min("year")).first()[0] < 2005
    assert balance.load_observations(late).exceptAll(found).isEmpty()


def test_further_years_are_those_of_clean_observations(spark, tiny, monkeypatch):
    """Only years off the axis count, and the pair list meets no row for every area."""
    study = streaming.StreamingStudy(spark, tiny, tiny)
    observations = balance.load_observations(read_table(spark, tiny, "balance_rows")).localCheckpoint()
    every = cleaning.year_axis(study.clean(observations))
    assert cleaning.year_axis(study.further_years(observations, [])) == every
    assert cleaning.year_axis(study.further_years(observations, every[2:])) == every[:2]
    joined = []
    monkeypatch.setattr(cleaning, "keep_commodity_elements", lambda rows, pairs: joined.append(rows) or rows)
    study.further_years(observations, every[2:])
    assert joined[0].count() == joined[0].select("comcode", "elecode", "year").distinct().count()
    assert {row[0] for row in joined[0].select("year").distinct().collect()}.isdisjoint(every[2:])


def test_a_batch_is_not_held_in_memory(spark, tiny, tmp_path, monkeypatch):
    held = []
    monkeypatch.setattr(store, "merge_lines", lambda lines, *_: held.append(lines.storageLevel.useMemory))
    streaming.StreamingStudy(spark, str(tmp_path), tiny, outputs=()).process_batch(read_table(spark, tiny, "balance_rows"), 0)
    assert held == [False]


def test_a_larger_panel_has_more_partitions(spark, tiny, monkeypatch):
    monkeypatch.setattr(study_plan, "ROWS_OF_A_TASK", 10)
    study = SurgeStudy(spark, tiny)
    wanted = -(-study.cleaned.count() // 10)
    assert wanted > 8 and study.panel_partitions >= wanted
    assert f", {study.panel_partitions}), REPARTITION_BY_NUM" in study.panel._jdf.queryExecution().executedPlan().toString()


def test_the_year_axis_costs_no_further_pass(spark, tiny):
    study = SurgeStudy(spark, tiny)
    study.cleaned
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("axis", "year axis")
    years = study.years
    assert list(tracker.getJobIdsForGroup("axis")) == []
    context.setJobGroup("", "")
    every = study.clean(balance.load_observations(study.lines))
    assert years == sorted(row[0] for row in every.select("year").distinct().collect())
