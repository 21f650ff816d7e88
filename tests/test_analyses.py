"""Tests for the analytical queries against hand-computed examples."""

import math
from datetime import date
from random import Random

import pytest

from barrelbook.plans import dashboard, dated, fields, territories
from barrelbook.sources.catalog import STORED_TABLES
from tests.support import (
    field_row,
    month,
    months,
    national_row,
    price_row,
    quota_row,
    collect_rows,
)

JANUARY = month("2023-01")


def test_missing_month_shifts_year_over_year_lag(spark, tables):
    periods = [period for period in months("2020-01", 14) if period != month("2020-06")]
    data_dir = tables(
        national_production=[
            national_row(period, 800 + i) for i, period in enumerate(periods)
        ]
    )
    trend_df = dashboard.monthly_production_price(spark, data_dir).filter(
        "production_month >= '2021-01-01'"
    )
    assert collect_rows(
        trend_df,
        "production_month",
        "brent_price_usd",
        "production_kbd_prev_year",
        "yoy_change_pct",
    ) == [
        (month("2021-01"), None, None, None),
        (month("2021-02"), None, 800, 1.5),
    ]


def test_rolling_correlation_requires_two_pairs_and_skips_incomplete_pairs(
    spark, tables
):
    periods = months("2023-01", 5)
    data_dir = tables(
        national_production=[
            national_row(period, kbd)
            for period, kbd in zip(periods, [100, None, 500, 300, 200])
        ]
        + [national_row(period, 7, territory="flat") for period in periods],
        spot_prices=[
            price_row(periods[i], usd)
            for i, usd in [(0, 10), (1, 99), (3, 20), (4, 30)]
        ],
    )
    rolling_df = dashboard.price_production_rolling(spark, data_dir)
    correlations = collect_rows(
        rolling_df.filter("territory = 'T'"), "brent_price_usd", "rolling_12m_corr"
    )
    assert correlations == [(10, None), (20, 1), (30, 0.5)]
    assert (
        collect_rows(rolling_df.filter("territory = 'flat'"), "rolling_12m_corr")
        == [(None,)] * 4
    )


def test_compliance_is_signed_deviation_from_quota(spark, tables):
    quotas = [
        quota_row(period, *pair)
        for period, pair in zip(
            months("2023-01", 3), [(1600, 1598), (0, 10), (5, None)]
        )
    ]
    compliance_df = dashboard.quota_compliance(spark, tables(production_quotas=quotas))
    assert collect_rows(compliance_df, "vs_quota_kbd", "compliance_pct") == [
        (None, None),
        (-2, -0.13),
        (10, None),
    ]


@pytest.fixture
def recent_fields(tables) -> str:
    measures_by_field = {
        "Alder": ([76, 77.5], 100),
        "Birch": ([90, 90], 120),
        "Cedar": ([None, None], 50),
        "Dale": ([95, 95], None),
    }
    rows = [
        field_row(period, name, kbd, nameplate)
        for name, (monthly_production, nameplate) in measures_by_field.items()
        for period, kbd in zip(months("2023-01", 2), monthly_production)
    ]
    return tables(production_by_field=rows)


def test_leaderboard_ranks_by_production_with_nulls_first(spark, recent_fields):
    assert collect_rows(
        dashboard.shut_in_leaderboard(spark, recent_fields, as_of=date(2023, 4, 15))
    ) == [
        ("T", 1, "Cedar", 0, "low", "\N{EM DASH}"),
        ("T", 2, "Dale", 0, "low", "\N{EM DASH}"),
        ("T", 3, "Birch", 25, "medium", "25.0%"),
        ("T", 4, "Alder", 23.3, "medium", "23.3%"),
    ]


@pytest.mark.parametrize(
    ("as_of", "reported"),
    [(date(2020, 1, 1), {2}), (date(2024, 2, 29), {1}), (date(2024, 3, 1), set())],
)
def test_recent_window_has_twelve_month_lookback_and_no_upper_bound(
    spark, recent_fields, as_of, reported
):
    ranked_df = dashboard.top_fields_recent(spark, recent_fields, as_of=as_of)
    assert {row.months_reported for row in ranked_df.collect()} == reported


def test_totals_exclude_fields_without_nameplate_capacity(spark, recent_fields):
    assert collect_rows(dashboard.national_shut_in_monthly(spark, recent_fields))[
        0
    ] == ("T", JANUARY, 166, 270, 54, 20, 3)


def test_kpis_do_not_forward_fill_price(spark, tables):
    data_dir = tables(
        national_production=[
            national_row(period, kbd)
            for period, kbd in zip(months("2023-01", 3), [900, 1234.5, None])
        ],
        spot_prices=[price_row(JANUARY, 60)],
        production_quotas=[quota_row(month("2026-01"), 1000, 810)],
    )
    assert collect_rows(
        dashboard.kpi_cards(spark, data_dir), "card", "figure", "note"
    ) == [
        ("price", "N/A", None),
        ("production", "1,235 kbd", "+0.0% YoY"),
        ("quota", "810 kbd", "-19.0% vs quota"),
        ("shut_in", "N/A", None),
    ]
    out_of_range_df = dashboard.kpi_snapshot(spark, data_dir, years=(1990, 1991))
    assert collect_rows(
        out_of_range_df, "production_kbd", "yoy_change_pct", "actual_kbd"
    ) == [(None, None, 810)]


def test_republishing_replaces_views_and_year_filter_preserves_values(
    spark, awkward_dir, tables
):
    full_df = dated.publish_dashboard(spark, awkward_dir)
    filtered_df = dated.publish_dashboard(spark, awkward_dir, years=(2024, 2024))
    assert collect_rows(filtered_df) == collect_rows(
        full_df.filter("year(month) = 2024")
    )
    view_names = [view.name for view in spark.catalog.listTables() if view.isTemporary]
    view_names = set(view_names) - {table.name for table in STORED_TABLES}
    assert len(view_names) == 6 and not any(
        spark.table(name).isEmpty() for name in view_names
    )
    dashboard.publish_views(spark, tables())
    assert all(spark.table(name).isEmpty() for name in view_names)


def test_reporting_gaps_merge_missing_rows_and_null_values(spark, tables):
    production_by_month = {
        "2023-01": None,
        "2023-03": 0,
        "2023-05": None,
        "2023-07": 7,
        "2023-08": 8,
        "2023-09": None,
    }
    data_dir = tables(
        production_by_field=[
            field_row(month(period), "Alder", kbd)
            for period, kbd in production_by_month.items()
        ]
    )
    assert [
        row[2:] for row in collect_rows(fields.reporting_gaps(spark, data_dir))
    ] == [
        (month("2023-01"), month("2023-02"), 2, 1, None, 0),
        (month("2023-04"), month("2023-06"), 3, 1, 0, 7),
        (month("2023-09"), month("2023-09"), 1, 1, 8, None),
    ]


def reference_quota_allocation(
    quota: float, production: dict, capacities: dict
) -> dict:
    """Allocate the quota pro rata by production, cap fields at capacity, and recursively redistribute the excess."""
    allocations = {
        name: quota * kbd / sum(production.values()) for name, kbd in production.items()
    }
    capped = {
        name: capacities[name]
        for name in allocations
        if allocations[name] > capacities[name]
    }
    uncapped = {name: kbd for name, kbd in production.items() if name not in capped}
    return (
        capped
        | reference_quota_allocation(quota - sum(capped.values()), uncapped, capacities)
        if capped
        else allocations
    )


def test_quota_allocation_matches_reference_implementation(spark, tables):
    rng = Random(1)
    rows = []
    quotas = []
    expected = {}
    for period in months("2023-01", 30):
        production, capacities = (
            {f"F{n}": rng.randint(1, 20) for n in range(12)} for _ in range(2)
        )
        quotas.append(quota_row(period, rng.randint(1, 160), None))
        rows += [
            field_row(period, name, production[name], capacities[name])
            for name in production
        ]
        expected |= {
            (period, name): kbd
            for name, kbd in reference_quota_allocation(
                quotas[-1]["quota_kbd"], production, capacities
            ).items()
        }
    rows += [
        field_row(JANUARY, "Idle", 0, 5),
        field_row(JANUARY, "Unrated", 5),
        field_row(month("2030-01"), "F", 1, 1),
    ]
    allocations_df = territories.allocate_quota_to_fields(
        spark, tables(production_by_field=rows, production_quotas=quotas)
    )
    actual = {
        (row.production_month, row.field_name): row.allocated_kbd
        for row in allocations_df.collect()
    }
    assert actual == pytest.approx(expected)


def test_elasticity_regression_recovers_known_coefficients(spark, tables):
    rng, periods = Random(1), months("2010-01", 63)
    prices = [rng.randint(40, 120) for _ in periods]
    price_sensitive_rows = [
        national_row(
            period,
            round(math.exp(12 + 0.3 * math.log(prices[i - 3]) - 0.02 * i / 12), 2),
        )
        for i, period in enumerate(periods)
    ]
    edge_case_rows = [national_row(period, 5, territory="flat") for period in periods]
    edge_case_rows += [
        national_row(period, 5, territory="short") for period in periods[:26]
    ]
    rows_by_table = {"national_production": price_sensitive_rows + edge_case_rows}
    elasticity_df = territories.price_elasticity(
        spark,
        tables(spot_prices=list(map(price_row, periods, prices)), **rows_by_table),
    )
    assert collect_rows(elasticity_df) == [
        pytest.approx(("T", 60, 12, 0.3, -0.02, 1), abs=1e-6),
        pytest.approx(("flat", 60, math.log(5), 0, 0, None), abs=1e-9),
    ]
    constant_price_rows = [price_row(period, 70) for period in periods]
    constant_price_df = territories.price_elasticity(
        spark, tables(spot_prices=constant_price_rows, **rows_by_table)
    )
    assert {row[2:] for row in collect_rows(constant_price_df)} == {
        (None, None, None, None)
    }


def test_correlation_is_null_for_constant_growth_rate(spark, tables):
    periods = months("2023-01", 5)
    data_dir = tables(
        national_production=list(
            map(national_row, periods, [100, 110, 121, 133.1, 146.41])
        ),
        spot_prices=list(map(price_row, periods, [50, 70, 60, 90, 40])),
    )
    correlations_df = territories.price_lead_lag_correlation(spark, data_dir)
    assert collect_rows(correlations_df, "lag_months", "pair_count", "correlation") == [
        (lag, 4 - lag, None) for lag in range(4)
    ]
