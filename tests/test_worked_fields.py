"""Field and territory analysis tests with hand-computed results, covering ties, nulls, gaps and boundary values."""

from datetime import date

import pytest

from barrelbook.plans import dashboard, fields, quality, territories
from tests.support import (
    field_row,
    month,
    months,
    national_row,
    price_row,
    quota_row,
    collect_rows,
)

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = months("2024-01", 8)


@pytest.fixture
def study(spark, tables):
    """Return a helper that runs a job on production_by_field rows and collects every column except territory."""
    return lambda job, rows, **extra_tables: collect_rows(
        job(spark, tables(production_by_field=rows, **extra_tables)).drop("territory")
    )


def test_top_ten_fields_ranks_nulls_first_and_limits_to_ten_despite_ties(study):
    rows = [field_row(JAN, name, 5, 6) for name in "ABCDEFGHI"]
    rows += [
        field_row(JAN, "Unknown", None, 9),
        field_row(JAN, "Large", 7),
        field_row(FEB, "Large", 7.01),
    ]
    rows += [
        field_row(JAN, "Rounds to five", 5.004),
        field_row(month("2023-12"), "Too old", 99),
    ]
    top_fields = study(
        lambda *args: dashboard.top_ten_fields(*args, as_of=date(2025, 1, 31)), rows
    )
    assert top_fields == [
        *[
            (position, name, None, None, 5, 1)
            for position, name in enumerate("ABCDEFGH", 1)
        ],
        (9, "Large", None, None, 7.01, None),
        (10, "Unknown", None, None, None, 0),
    ]


def test_field_yoy_change_compares_by_row_offset_and_calendar_month(study):
    values = [0, 80, None, *[50] * 9, 60, 80.004, 40, 10]
    rows = [
        field_row(period, "A", kbd)
        for period, kbd in zip(months("2023-01", 16), values)
        if period != month("2023-06")
    ]
    assert study(fields.field_yoy_change, rows)[-4:] == [
        ("A", JAN, 60, None, None, None, None),
        ("A", FEB, 80.004, month("2023-01"), 0, None, 0.01),
        ("A", MAR, 40, month("2023-02"), 80, -50, None),
        ("A", APR, 10, month("2023-03"), None, None, -80),
    ]


def test_latest_field_status_classifies_by_rounded_shut_in_percentage(study):
    rows = [
        field_row(JAN, "A", 1, 2, operator="Old"),
        field_row(FEB, "A", 74.951, 100),
        field_row(MAY, "A", None, 9),
    ]
    rows += [
        field_row(MAR, "B", 74.95, 100),
        field_row(APR, "C", 5, 0),
        field_row(JAN, "D", None),
    ]
    assert study(
        fields.latest_field_status,
        rows + [field_row(MAY, "E", 9, 10, shut_in_reason="Leak")],
    ) == [
        ("A", FEB, None, 74.951, 100, None, 25, "medium", 3),
        ("B", MAR, None, 74.95, 100, None, 25.1, "high", 2),
        ("C", APR, None, 5, 0, None, None, "low", 1),
        ("E", MAY, None, 9, 10, "Leak", 10, "low", 0),
    ]


def test_complete_field_panel_flags_gaps_and_counts_over_twelve_calendar_months(study):
    rows = [
        field_row(JAN, "A", None),
        field_row(FEB, "A", 0),
        field_row(month("2025-02"), "A", 7),
    ]
    assert study(fields.complete_field_panel, rows) == [
        ("A", JAN, "no_figure", None, None, 0),
        ("A", FEB, "reported", 0, FEB, 1),
        *[("A", period, "no_row", None, FEB, 1) for period in months("2024-03", 11)],
        ("A", month("2025-02"), "reported", 7, month("2025-02"), 1),
    ]


def test_shut_in_by_cause_normalizes_reasons_and_counts_leap_day(study):
    reasons = [
        (FEB, "A", "LEAK : north: line"),
        (MAR, "A", "leak"),
        (APR, "B", " : none"),
        (APR, "C", None),
    ]
    rows = [
        field_row(period, name, 9, 10, shut_in_reason=reason)
        for period, name, reason in reasons
    ]
    rows += [
        field_row(MAY, "A", None, 10, shut_in_reason="Storm"),
        field_row(JUN, "A", 10, 10, shut_in_reason="Storm"),
    ]
    assert study(fields.shut_in_by_cause, rows) == [
        (2024, "leak", 2, 1, 60, 50),
        (2024, "unstated", 2, 2, 60, 50),
    ]


OUTAGE_ROWS = [
    field_row(JAN, "A", 74.999, 100),
    field_row(FEB, "A", 0, 100, shut_in_reason=" Leak: valve", operator="New"),
    field_row(MAR, "A", 75, 100),
    field_row(APR, "A", 50, 100, shut_in_reason="leak"),
    field_row(JUN, "A", 50, 100),
    field_row(JUL, "A", None, 100),
]


def test_shut_in_episodes_end_at_25_percent_threshold_gap_or_null(study):
    assert study(fields.shut_in_episodes, OUTAGE_ROWS) == [
        ("A", JAN, FEB, 2, 100, 3675.031, " Leak: valve"),
        ("A", APR, APR, 1, 50, 1500, "leak"),
        ("A", JUN, JUN, 1, 50, 1500, None),
    ]


def test_outage_recovery_curves_exclude_censored_episodes_from_final_month_risk_set(
    study,
):
    recovery_rows = [
        field_row(JAN, "B", 0, 9, shut_in_reason="LEAK"),
        field_row(FEB, "B", 9, 9),
    ]
    assert study(fields.outage_recovery_curves, OUTAGE_ROWS + recovery_rows) == [
        ("leak", 1, 1, 1, 2, 0.5),
        ("leak", 2, 1, 0, 1, 0),
        ("unstated", 1, 0, 1, 0, 1),
    ]


def test_estimate_unrated_shut_in_looks_back_eleven_calendar_months(study):
    rows = [
        field_row(month("2023-02"), "A", 50, 60),
        field_row(JAN, "A", 15),
        field_row(FEB, "A", 10),
    ]
    rows += [
        field_row(JAN, "B", 1, 0),
        field_row(MAR, "A", 99, 99),
        field_row(APR, "C", 0),
        field_row(MAY, "C", None),
    ]
    assert study(fields.estimate_unrated_shut_in, rows) == [
        (JAN, 1, 15, 35, 6.3),
        (FEB, 1, 10, 5, 0),
        (APR, 1, 0, 0, None),
    ]


def test_deferred_revenue_does_not_impute_missing_prices(study):
    rows = [
        field_row(JAN, "A", 9, 10, operator="X/Y"),
        field_row(FEB, "A", 9, 10, operator="X/Y", territory="U"),
    ]
    rows += [
        field_row(FEB, "B", 0, 2),
        field_row(JAN, "C", 1, 1.001, operator="X"),
        field_row(JAN, "D", None, 5),
    ]
    prices = [price_row(JAN, 80.01), price_row(FEB, 70, series_id="Other")]
    assert study(fields.deferred_revenue, rows, spot_prices=prices) == [
        (None, 2024, 58, 58, None),
        ("X", 2024, 0.031, 0, 2480.31),
        ("X/Y", 2024, 60, 29, 2480310),
    ]


def test_field_output_shares_breaks_ties_by_code_point(study):
    rows = [
        field_row(APR, "a", 1),
        field_row(APR, "B", 0.5),
        field_row(JUN, "B", 0.5, operator="New"),
    ]
    rows += [
        field_row(JUN, "C", 1),
        field_row(JAN, "Idle", 0),
        field_row(JAN, "Unknown", None),
    ]
    assert study(fields.field_output_shares, rows) == [
        (2024, "B", 30, 1, 33.3333, 33.3333),
        (2024, "C", 30, 2, 33.3333, 66.6667),
        (2024, "a", 30, 3, 33.3333, 100),
    ]


def test_yoy_change_drivers_sum_to_net_change(study):
    kbd_by_field = {
        "Up": (10, 14),
        "b": (10, 7),
        "Z": (5, 2),
        "New": (None, 20),
        "Gone": (1, None),
    }
    rows = [
        field_row(period, name, kbd)
        for name, pair in kbd_by_field.items()
        for period, kbd in zip([month("2023-01"), JAN], pair)
    ]
    rows += [
        field_row(month("2023-02"), "Up", 3),
        field_row(FEB, "Up", 3),
        field_row(MAR, "Up", 9),
    ]
    assert study(fields.yoy_change_drivers, rows) == [
        (JAN, 17, 4, 6, 20, 1, "Z"),
        (FEB, 0, 0, 0, 0, 0, None),
    ]


def test_operator_tenures_span_gaps_and_restart_when_operator_returns(study):
    history = [
        (JAN, "X", 1),
        (FEB, None, 99),
        (APR, "X", 1.01),
        (MAY, "x", None),
        (JUN, "X", 4),
    ]
    assert study(
        fields.operator_tenures,
        [
            field_row(period, "A", kbd, operator=operator)
            for period, operator, kbd in history
        ],
    ) == [
        ("A", 1, "X", None, JAN, APR, 2, 1.01, False),
        ("A", 2, "x", "X", MAY, MAY, 1, None, False),
        ("A", 3, "X", "x", JUN, JUN, 1, 4, True),
    ]


def test_annual_production_rollup_distinguishes_null_grade_from_subtotal(spark, tables):
    rows = [field_row(FEB, "A", 1, 3, crude_grade="Light"), field_row(APR, "A", 2)]
    rows += [field_row(APR, "A", None, 5, crude_grade="Light", territory="U")]
    assert collect_rows(
        fields.annual_production_rollup(spark, tables(production_by_field=rows)).drop(
            "year"
        )
    ) == [
        ("grade", None, None, 60, None, 1),
        ("grade", None, "Light", 29, 58, 2),
        ("territory", "T", None, 89, 58, 1),
        ("territory", "U", None, None, 0, 1),
        ("territory_grade", "T", None, 60, None, 1),
        ("territory_grade", "T", "Light", 29, 58, 1),
        ("territory_grade", "U", "Light", None, 0, 1),
        ("total", None, None, 89, 58, 2),
    ]


def test_field_decline_and_recovery_uses_earliest_peak_and_subsequent_trough(study):
    rows = [
        field_row(period, "A", kbd)
        for period, kbd in zip(months("2024-01", 7), [1, 80, 64, 80, 64, 65, None])
    ]
    assert study(
        fields.field_decline_and_recovery,
        rows + [field_row(JAN, "B", 5), field_row(JAN, "Idle", 0)],
    ) == [
        ("A", FEB, 80, MAR, 64, JUN, 65, 18.8, 6.3),
        ("B", JAN, 5, JAN, 5, JAN, 5, 0, None),
    ]


def test_production_outliers_exceed_five_mads_and_require_eight_values_per_year(study):
    kbd_by_field = {
        "A": [2.499, 2.5, 9, 10, 10, 11, 12, 17.501],
        "Seven values": [9, 10, 10, 11, 12, 13, 99, None],
        "Steady": [5] * 7 + [99],
    }
    rows = [
        field_row(period, name, kbd, shut_in_reason="Leak" if period == JAN else None)
        for name, values in kbd_by_field.items()
        for period, kbd in zip(months("2024-01", 8), values)
    ]
    assert study(fields.production_outliers, rows) == [
        ("A", JAN, 2.499, 10, 1.5, "drop", True),
        ("A", AUG, 17.501, 10, 1.5, "spike", False),
    ]


def test_reconcile_production_sources_keeps_months_from_any_source(study):
    rows = [
        field_row(JAN, "A", 100, 120),
        field_row(JAN, "B", 99.99),
        field_row(FEB, "A", 1),
    ]
    rows += [field_row(MAR, "A", None)]
    assert study(
        territories.reconcile_production_sources,
        rows,
        national_production=[national_row(JAN, 200), national_row(FEB, 0)],
        production_quotas=[quota_row(JAN, 1, 200.01), quota_row(APR, 1, 7)],
    ) == [
        (JAN, 199.99, 200, 200.01, -0.01, 0.01),
        (FEB, 1, 0, None, None, None),
        (MAR, None, None, None, None, None),
        (APR, None, None, 7, None, None),
    ]


def test_quota_breach_streaks_end_at_exact_quota_zero_quota_or_gap(study):
    reports = [
        (JAN, 100, 101),
        (FEB, 100, 103),
        (MAR, 100, 100),
        (APR, 0, 5),
        (MAY, 200, 200.01),
        (JUL, 10, 11),
    ]
    quotas = [quota_row(*report) for report in reports] + [
        quota_row(AUG, 1, None, territory="U")
    ]
    assert study(territories.quota_breach_streaks, [], production_quotas=quotas) == [
        (JAN, FEB, 2, 118, 3, False),
        (MAY, MAY, 1, 0.31, 0.01, False),
        (JUL, JUL, 1, 31, 10, True),
    ]


def test_quota_shortfall_vs_shut_in_counts_only_months_below_quota(study):
    reports = [
        (JAN, 100, 90),
        (FEB, 100, 99),
        (MAR, 100, 100),
        (APR, 100, None),
        (month("2025-01"), 2, 1),
    ]
    rows = [
        field_row(JAN, "b", 0, 5),
        field_row(JAN, "Z", 5, 10),
        field_row(FEB, "b", None, 5),
    ]
    rows += [field_row(MAR, "Large", 0, 999), field_row(JAN, "Over", 9, 1)]
    quotas = [quota_row(*report) for report in reports]
    assert study(
        territories.quota_shortfall_vs_shut_in, rows, production_quotas=quotas
    ) == [
        (2024, 2, 1, 339, 310, "Z"),
        (2025, 1, 0, 31, 0, None),
    ]


def test_seasonally_adjusted_production_removes_seasonality_and_requires_full_years(
    spark, tables
):
    seasonal_pattern = [160, 40, *[100] * 10]
    rows = [
        national_row(period, seasonal_pattern[period.month - 1])
        for period in months("2022-01", 24)
    ]
    rows += [
        national_row(period, i, territory="U")
        for i, period in enumerate(months("2022-01", 14))
    ]
    result = territories.seasonally_adjusted_production(
        spark, tables(national_production=rows)
    )
    full_series, short_series = [
        collect_rows(result.filter(result.territory == name).drop("territory"))
        for name in "TU"
    ]
    assert [row[2] for row in full_series] == [None] * 6 + [pytest.approx(100)] * 12 + [
        None
    ] * 6
    assert [row[3:] for row in full_series] == [
        pytest.approx((kbd / 100, 100)) for kbd in seasonal_pattern * 2
    ]
    assert [row[1:] for row in short_series] == [
        (kbd, 7 if kbd == 7 else None, None, None) for kbd in range(1, 14)
    ]


# Skewed input: all rows share one territory and month, with ten-way ties on each value, so groups span many buckets.
MANY_FIELD_ROWS = [
    field_row(JAN, f"F{i:04d}", 100 - i // 10, 100) for i in range(1_000)
]


def test_skewed_territory_is_ranked_across_buckets(study):
    ranked_rows = study(
        lambda *args: dashboard.top_fields_recent(*args, as_of=JAN), MANY_FIELD_ROWS
    )
    assert [row[:2] for row in ranked_rows] == [
        (i + 1, f"F{i:04d}") for i in range(1_000)
    ]
    shut_in_rows = study(dashboard.shut_in_detail, MANY_FIELD_ROWS)
    assert [row[-1] for row in shut_in_rows] == [
        991 - i // 10 * 10 + i % 10 for i in range(10, 1_000)
    ]


def test_skewed_territory_shares_accumulate_across_buckets(study):
    shares = study(fields.field_output_shares, MANY_FIELD_ROWS)
    assert [row[3] for row in shares] == list(range(1, 1_001))
    assert [shares[i][-1] for i in (0, 499, 999)] == [0.198, 74.7525, 100]


def test_skewed_territory_quota_allocations_are_capped_at_nameplate(study):
    # Doubling production caps the 510 fields with at least 50 kbd at nameplate; the rest are allocated 2 * 12,250 kbd.
    allocations = study(
        territories.allocate_quota_to_fields,
        MANY_FIELD_ROWS,
        production_quotas=[quota_row(JAN, 75_500, None)],
    )
    assert [row[-1] for row in allocations] == pytest.approx(
        [min(2 * row["production_kbd"], 100) for row in MANY_FIELD_ROWS]
    )


def test_hot_key_revisions_are_counted_across_buckets(study):
    lines = [field_row("2024-01", "A", str(i // 3 % 100)) for i in range(1_200)]
    assert study(quality.field_report_revisions, [], field_lines=lines) == [
        (JAN, "A", 1_200, 399, 0, 99, -99)
    ]
