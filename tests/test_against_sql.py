"""The main jobs against plain SQL statements of their results, on the small tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tradepanel.plans import checks, quantity, quantity_sql, sourcing, trade, trade_sql

CASES = [
    (quantity.own_surge_rules_by_group, quantity_sql.OWN_RULES_SQL,
     ["group_name", "rule", "surges", "eligible", "frequency"]),
    (quantity.observation_history, quantity_sql.OBSERVATION_HISTORY_SQL,
     ["areacode", "comcode", "elecode", "year", "value", "valid_from", "valid_to"]),
    (sourcing.import_surge_suppliers, trade_sql.SUPPLIERS_SQL,
     ["areacode", "comcode", "year", "nomenclature", "partner_iso3", "value_kusd",
      "baseline_kusd", "share", "baseline_share"]),
    (sourcing.import_surges_with_production_falls, trade_sql.PRODUCTION_FALLS_SQL,
     ["group_name", "surge", "judged", "falls", "fall_share"]),
    (sourcing.imports_filled_from_partner_exports, trade_sql.FILLED_IMPORTS_SQL,
     ["nomenclature", "product_code", "importer_iso3", "exporter_iso3", "year", "source",
      "value_kusd", "quantity", "quantity_unit", "mirror_ratio"]),
    (quantity.load_balance_observations, quantity_sql.OBSERVATIONS_SQL,
     ["areacode", "comcode", "elecode", "year", "value"]),
    (quantity.balance_csv_roundtrip, quantity_sql.OBSERVATIONS_SQL,
     ["areacode", "comcode", "elecode", "year", "value"]),
    (quantity.observations_incremental_merge, quantity_sql.OBSERVATIONS_SQL,
     ["areacode", "comcode", "elecode", "year", "value"]),
    (quantity.clean_balance_panel, quantity_sql.CLEAN_PANEL_SQL,
     ["areacode", "comcode", "elecode", "year", "value"]),
    (quantity.series_baselines, quantity_sql.BASELINES_SQL,
     ["areacode", "comcode", "elecode", "year", "value", "roll_mean", "roll_sd"]),
    (quantity.surge_flags_fixture_rules, quantity_sql.HEADLINE_FLAGS_SQL,
     ["areacode", "comcode", "elecode", "year", "value", "ratio", "sd"]),
    (quantity.area_group_membership, quantity_sql.MEMBERSHIP_SQL,
     ["areacode", "scheme", "group_name"]),
    (quantity.study_areas, quantity_sql.STUDY_AREAS_SQL, ["areacode", "in_old", "in_new"]),
    (quantity.surge_frequency_by_group, quantity_sql.GROUP_FREQUENCY_SQL,
     ["group_name", "rule", "family", "multiplier", "surges", "eligible", "frequency"]),
    (quantity.availability_by_commodity, quantity_sql.AVAILABILITY_BY_COMMODITY_SQL,
     ["comcode", "year", "n_series", "n_areas"]),
    (quantity.surge_flags_by_rule, quantity_sql.FLAGS_BY_RULE_SQL,
     ["areacode", "comcode", "elecode", "year", "rule", "value", "roll_mean", "roll_sd",
      "threshold", "surge"]),
    (quantity.year_periods, quantity_sql.YEAR_PERIODS_SQL, ["year", "period"]),
    (quantity.country_surges_by_period, quantity_sql.COUNTRY_PERIOD_SQL,
     ["areacode", "comcode", "elecode", "period", "rule", "surges"]),
    (quantity.regional_surges_by_period, quantity_sql.REGIONAL_PERIOD_SQL,
     ["group_name", "comcode", "elecode", "period", "rule", "surges"]),
    (quantity.regional_surges_by_year, quantity_sql.REGIONAL_YEAR_SQL,
     ["group_name", "comcode", "elecode", "year", "rule", "surges"]),
    (quantity.group_surge_table, quantity_sql.GROUP_SURGE_TABLE_SQL,
     ["group_name", "comcode", "elecode", "year", "rule", "surges", "eligible"]),
    (quantity.first_surge_year, quantity_sql.FIRST_SURGE_YEAR_SQL,
     ["areacode", "comcode", "elecode", "first_year", "judged_before"]),
    (quantity.top_surge_series, quantity_sql.TOP_SURGE_SERIES_SQL,
     ["rank", "areacode", "comcode", "elecode", "surges", "eligible"]),
    (quantity.simultaneous_surges_by_commodity_year, quantity_sql.SIMULTANEOUS_SURGES_SQL,
     ["comcode", "year", "surging_areas", "judged_areas"]),
    (quantity.commodity_period_frequency, quantity_sql.COMMODITY_PERIOD_FREQUENCY_SQL,
     ["comcode", "period", "surges", "eligible", "frequency"]),
    (quantity.surge_rule_agreement, quantity_sql.RULE_AGREEMENT_SQL,
     ["comcode", "ratio", "sd", "rows"]),
    (quantity.eligible_observations, quantity_sql.ELIGIBLE_OBSERVATIONS_SQL,
     ["areacode", "comcode", "elecode", "rule", "eligible", "surges"]),
    (quantity.critical_multiplier, quantity_sql.CRITICAL_MULTIPLIER_SQL,
     ["areacode", "comcode", "elecode", "year", "critical"]),
    (quantity.surge_episodes, quantity_sql.SURGE_EPISODES_SQL,
     ["areacode", "comcode", "elecode", "first_year", "last_year", "years", "peak_value"]),
    (quantity.surge_duration_distribution, quantity_sql.SURGE_DURATION_SQL,
     ["group_name", "comcode", "elecode", "duration", "episodes", "share"]),
    (quantity.surge_frequency_sd_rules_by_group, quantity_sql.SD_RULES_FREQUENCY_SQL,
     ["group_name", "rule", "family", "multiplier", "surges", "eligible", "frequency"]),
    (quantity.surge_frequency_by_area, quantity_sql.AREA_FREQUENCY_SQL,
     ["areacode", "rule", "surges", "eligible", "frequency"]),
    (quantity.series_coverage_summary, quantity_sql.SERIES_COVERAGE_SQL,
     ["areacode", "comcode", "elecode", "first_year", "last_year", "observed",
      "missing_inside", "longest_gap"]),
    (trade.import_price_measures_long, trade_sql.PRICE_MEASURES_LONG_SQL,
     ["nomenclature", "product_code", "reporter_iso3", "partner_iso3", "year", "measure",
      "amount"]),
    (trade.unit_price_surges, trade_sql.UNIT_PRICE_SURGES_SQL,
     ["nomenclature", "product_code", "reporter_iso3", "partner_iso3", "year",
      "price_usd_per_tonne", "roll_mean", "surge"]),
    (quantity.surge_frequency_by_income_class, quantity_sql.INCOME_CLASS_FREQUENCY_SQL,
     ["group_name", "rule", "surges", "eligible", "frequency"]),
    (quantity.surge_frequency_by_development_status, quantity_sql.DEVELOPMENT_FREQUENCY_SQL,
     ["group_name", "rule", "surges", "eligible", "frequency"]),
    (trade.import_surges_with_price_falls, trade_sql.PRICE_FALLS_SQL,
     ["group_name", "surge", "judged", "falls", "fall_share"]),
    (trade.price_surge_frequency_by_group, trade_sql.PRICE_SURGE_FREQUENCY_SQL,
     ["group_name", "partner_scope", "surges", "eligible", "frequency"]),
    (trade.trade_balance_surge_agreement, trade_sql.SURGE_AGREEMENT_SQL,
     ["comcode", "judged", "both", "trade_only", "balance_only", "neither"]),
    (quantity.surge_frequency_by_group_all_pairs, quantity_sql.ALL_PAIRS_FREQUENCY_SQL,
     ["group_name", "rule", "surges", "eligible", "frequency"]),
    (quantity.surge_frequency_by_group_year, quantity_sql.GROUP_YEAR_FREQUENCY_SQL,
     ["group_name", "comcode", "year", "rule", "surges", "eligible", "frequency"]),
    (quantity.surge_frequency_by_group_period, quantity_sql.GROUP_PERIOD_FREQUENCY_SQL,
     ["group_name", "comcode", "period", "rule", "surges", "eligible", "frequency"]),
    (quantity.malformed_balance_rows, quantity_sql.MALFORMED_LINES_SQL,
     ["file_name", "line_no", "reason"]),
    (quantity.duplicate_series_years, quantity_sql.DUPLICATE_SERIES_YEARS_SQL,
     ["areacode", "comcode", "elecode", "year", "n_values", "min_value", "max_value"]),
    (quantity.validity_masked_observations, quantity_sql.VALIDITY_MASKED_SQL,
     ["areacode", "comcode", "elecode", "year", "value", "side"]),
    (quantity.surge_flags_custom_rule, quantity_sql.CUSTOM_RULE_SQL,
     ["areacode", "comcode", "elecode", "year", "rule", "threshold", "surge"]),
    (quantity.multiplier_at_target_frequency, quantity_sql.TARGET_MULTIPLIER_SQL,
     ["group_name", "multiplier", "frequency"]),
    (quantity.country_surges_by_year, quantity_sql.COUNTRY_YEAR_SQL,
     ["areacode", "comcode", "elecode", "year", "rule", "surges"]),
    (quantity.surges_by_country_year_export, quantity_sql.COUNTRY_YEAR_EXPORT_SQL,
     ["areacode", "comcode", "elecode", "year", "rule", "measure", "amount"]),
    (quantity.panel_with_income_class, quantity_sql.PANEL_WITH_INCOME_SQL,
     ["areacode", "comcode", "elecode", "year", "value", "region"]),
    (quantity.area_dimension, quantity_sql.AREA_DIMENSION_SQL, ["areacode", "areaname"]),
    (checks.lookup_table_checks, quantity_sql.LOOKUP_CHECKS_SQL,
     ["table_name", "key_text", "problem"]),
    (trade.trade_reporter_area_match, trade_sql.REPORTER_AREA_MATCH_SQL,
     ["reporter_iso3", "rows", "areacode"]),
    (trade.trade_flow_checks, trade_sql.TRADE_FLOW_CHECKS_SQL, ["problem", "rows"]),
    (quantity.surge_window_sensitivity, quantity_sql.WINDOW_SENSITIVITY_SQL,
     ["window", "group_name", "surges", "eligible", "frequency"]),
    (quantity.balance_cell_quality, quantity_sql.CELL_QUALITY_SQL,
     ["file_name", "lines", "malformed_lines", "value_cells", "missing_cells", "junk_cells"]),
    (quantity.balance_label_conflicts, quantity_sql.LABEL_CONFLICTS_SQL,
     ["label_column", "code", "n_spellings"]),
    (trade.trade_import_surges_by_group, trade_sql.TRADE_IMPORT_SURGES_SQL,
     ["group_name", "surges", "eligible", "frequency"]),
    (trade.import_unit_prices, trade_sql.UNIT_PRICES_SQL,
     ["nomenclature", "product_code", "reporter_iso3", "partner_iso3", "year",
      "trade_value_kusd", "quantity", "price_usd_per_tonne"]),
]


@pytest.mark.parametrize("job, sql, columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, job, sql, columns):
    got = rows_of(job(spark, small), columns)
    want = sql_rows(small, sql, columns)
    assert_same_rows(got, want)


@pytest.mark.parametrize("job, sql, columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql, columns):
    """The small copy with NULLs, repeated rows and repeated keys."""
    got = rows_of(job(spark, odd), columns)
    want = sql_rows(odd, sql, columns)
    assert_same_rows(got, want)


def test_availability_matrix_matches_long_counts(spark, small):
    wide = quantity.quantity_data_availability(spark, small)
    years = [c for c in wide.columns if c.isdigit()]
    assert years == sorted(years)
    got = sorted(
        (r["areacode"], r["areaname"], int(y), r[y])
        for r in wide.collect() for y in years if r[y] is not None
    )
    want = sql_rows(small, quantity_sql.AVAILABILITY_LONG_SQL,
                    ["areacode", "areaname", "year", "n_series"])
    assert got == sorted(want, key=lambda r: (r[0], r[1] or "", r[2]))
