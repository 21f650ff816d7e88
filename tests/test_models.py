"""Tests for approximate aggregates and fitted models against brute force, known values and holdout months."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from barrelbook.analyses.sketches import count_active_fields_between
from barrelbook.functions.months import shift_month
from barrelbook.plans import fields, modelling
from tests.support import (
    field_row,
    month,
    months,
    national_row,
    read_json_report,
    collect_rows,
)


def read_table_rows(data_dir: str, table: str = "production_by_field") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def iter_offline_shares(rows: list[dict]):
    for row in rows:
        if row["production_kbd"] is not None and (row["nameplate_kbd"] or 0) > 0:
            yield row, float(
                max(row["nameplate_kbd"] - row["production_kbd"], 0)
                / row["nameplate_kbd"]
            )


def test_active_field_estimates_are_within_five_percent(spark, tables, output):
    calendar = months("2020-01", 30)
    rows = [
        field_row(
            calendar[(i + offset) % 29 + (i % 29 > 20)],
            f"F{i // 2}",
            kbd,
            territory="TU"[i % 2],
        )
        for i in range(40_000)
        for offset, kbd in [(0, 1), (5, i % 2), (9, None)]
    ]
    producing_rows = [row for row in rows if row["production_kbd"]]
    active_by_month = group_by_key(
        (row["production_month"], (row["territory"], row["field_name"]))
        for row in producing_rows
    )

    def expected_count(start: date, end: date):
        distinct_fields = {
            field
            for period in active_by_month
            if start <= period <= end
            for field in active_by_month[period]
        }
        return pytest.approx(len(distinct_fields), rel=0.05, abs=2)

    estimates_df = fields.approx_active_fields(
        spark, tables(production_by_field=rows), output.path
    )
    expected = [
        (
            m,
            expected_count(m, m),
            expected_count(shift_month(m, -11), m),
            expected_count(date.min, m),
        )
        for m in sorted(active_by_month)
    ]
    assert collect_rows(estimates_df) == expected
    sketches_df = spark.read.parquet(f"{output.path}/sketches/active_fields")
    assert count_active_fields_between(sketches_df, calendar[3], calendar[8]).first()[
        0
    ] == expected_count(calendar[3], calendar[8])


def test_quantile_rank_error_is_within_half_a_percent(spark, tables, awkward_dir):
    rng = Random(1)
    generated_rows = [
        field_row(month("2030-01"), f"F{n}", rng.randrange(110_000) / 1000, 100)
        for n in range(60_000)
    ]
    rows = read_table_rows(awkward_dir) + generated_rows
    values = group_by_key(
        ((row.get("crude_grade"), row["production_month"].year), 100 * share)
        for row, share in iter_offline_shares(rows)
    )
    estimates = fields.approx_shut_in_quantiles(
        spark, tables(production_by_field=rows)
    ).collect()
    assert {(row.crude_grade, row.year): row.row_count for row in estimates} == {
        k: len(v) for k, v in values.items()
    }
    for row in estimates:
        sorted_values = sorted(values[row.crude_grade, row.year])
        count = row.row_count
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                sorted_values[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_values[max_rank - 1] + 1e-9
            )


def test_decline_curves_fit_as_well_as_grid_search(spark, tables, sample_dir):
    production_curves = {
        "Exact": lambda t: 1900 / (1 + 0.4 * 0.03 * t) ** (1 / 0.4),
        "Flat": lambda t: 5,
        "Rising": lambda t: 5 + t,
        "Cliff": lambda t: 2000 if t < 2 else 0.001,
        "Short": lambda t: 5 if t < 23 else 0,
    }
    rows = read_table_rows(sample_dir) + [
        field_row(period, name, round(curve_fn(t), 3), territory="T")
        for name, curve_fn in production_curves.items()
        for t, period in enumerate(months("2015-01", 80))
    ]
    rows_by_field = group_by_key(
        ((r["territory"], r["field_name"]), r)
        for r in rows
        if (r["production_kbd"] or 0) > 0
    )
    fits = modelling.fit_decline_curves(
        spark, tables(production_by_field=rows)
    ).collect()
    assert {(fit.territory, fit.field_name) for fit in fits} == {
        key for key, group in rows_by_field.items() if len(group) >= 24
    }
    rates, exponents = np.meshgrid(
        [0, *np.geomspace(1e-5, 1, 300)], np.linspace(0.05, 1, 20)
    )
    for fit in fits:
        field_rows = rows_by_field[fit.territory, fit.field_name]
        periods, y = [r["production_month"] for r in field_rows], np.log(
            [float(r["production_kbd"]) for r in field_rows]
        )
        t = np.array(
            [
                (period.year - min(periods).year) * 12
                + period.month
                - min(periods).month
                for period in periods
            ]
        )
        best_grid_rmse = (
            (y + np.log1p((exponents * rates)[..., None] * t) / exponents[..., None])
            .std(axis=-1)
            .min()
        )
        y_pred = (
            np.log(fit.initial_kbd)
            - np.log1p(fit.exponent * fit.decline_rate * t) / fit.exponent
        )
        assert (fit.observations, fit.first_month) == (len(periods), min(periods))
        assert 0 <= fit.decline_rate <= 1 and 0.05 <= fit.exponent <= 1
        assert fit.rmse_log == pytest.approx(
            np.sqrt(np.mean((y - y_pred) ** 2)), abs=1e-9
        )
        assert fit.rmse_log <= best_grid_rmse + 1e-5
    exact_fit = next(fit for fit in fits if fit.field_name == "Exact")
    assert (
        exact_fit.initial_kbd,
        exact_fit.decline_rate,
        exact_fit.exponent,
    ) == pytest.approx((1900, 0.03, 0.4), rel=1e-3)


def generate_segmentations(length: int):
    """Yield segment sizes for the unsplit series and every split into segments of at least 6 points."""
    yield (length,)
    for first_size in range(6, length - 5):
        yield from (
            (first_size, *rest) for rest in generate_segmentations(length - first_size)
        )


def compute_segmentation_cost(values: list[float], sizes) -> float:
    return sum(
        0.1 + len(segment) * segment.var()
        for segment in np.split(np.log(values), np.cumsum(sizes)[:-1])
    )


def test_level_shifts_minimise_segmentation_cost(spark, tables):
    rng = Random(1)
    series = {
        f"T{length}": [
            round(100 * (1 + step // 7 % 3) * rng.uniform(0.7, 1.3), 2)
            for step in range(length)
        ]
        for length in (1, 5, 11, 12, 13, 19, 26, 34)
    }
    rows = [
        national_row(period, kbd, territory=territory)
        for territory, values in series.items()
        for period, kbd in zip(months("2015-01", 80)[::2], [0, None, *values])
    ]
    segments_df = modelling.production_level_shifts(
        spark, tables(national_production=rows)
    )
    segments_by_territory = group_by_key(
        (row[0], row) for row in collect_rows(segments_df)
    )
    assert segments_by_territory.keys() == series.keys()
    for territory, values in series.items():
        _, segment_numbers, _, _, sizes, means = zip(*segments_by_territory[territory])
        assert sizes in generate_segmentations(
            len(values)
        ) and segment_numbers == tuple(range(1, len(sizes) + 1))
        assert (
            compute_segmentation_cost(values, sizes)
            <= min(
                compute_segmentation_cost(values, candidate)
                for candidate in generate_segmentations(len(values))
            )
            + 1e-9
        )
        assert means == pytest.approx(
            [
                segment.mean()
                for segment in np.split(np.array(values), np.cumsum(sizes)[:-1])
            ]
        )


def test_forecast_beats_baseline_without_data_leakage(
    spark, larger_sample_dir, tables, output
):
    forecasts_df = modelling.forecast_national_production(
        spark, larger_sample_dir, output.path
    )
    eval_rows = np.array(
        collect_rows(
            forecasts_df.filter("actual_kbd > 0"),
            "actual_kbd",
            "forecast_kbd",
            "baseline_kbd",
        )
    )
    mean_abs_errors = np.abs(eval_rows[:, 1:] - eval_rows[:, :1]).mean(axis=0)
    assert mean_abs_errors[0] < mean_abs_errors[1]
    assert list(read_json_report(output, "forecast_errors").values()) == pytest.approx(
        [len(eval_rows), *mean_abs_errors]
    )
    history = read_table_rows(larger_sample_dir, "national_production")
    train_rows = [row for row in history if row["production_month"] < month("2025-07")]
    train_only_forecasts_df = modelling.forecast_national_production(
        spark, tables(national_production=train_rows[::-1])
    )
    assert collect_rows(train_only_forecasts_df.drop("actual_kbd")) == collect_rows(
        forecasts_df.drop("actual_kbd")
    )


def test_forecast_handles_sparse_short_and_level_shifted_histories(spark, tables):
    calendar = months("2010-01", 120)
    rows = [national_row(period, 40, territory="sparse") for period in calendar[::3]]
    rows += [
        national_row(period, 900 if period < calendar[-2] else 300, territory="fallen")
        for period in calendar
    ]
    rows += [
        national_row(period, 5 if period < calendar[35] else 0, territory="short")
        for period in calendar
    ]
    forecasts_df = modelling.forecast_national_production(
        spark, tables(national_production=rows)
    )
    assert collect_rows(forecasts_df) == [
        (territory, period, pytest.approx(kbd), kbd, None)
        for territory, kbd in [("fallen", 300), ("sparse", 40)]
        for period in months("2025-07", 12)
    ]


def test_risk_scores_meet_quality_thresholds_without_data_leakage(
    spark, larger_sample_dir, tables, output
):
    scores_df = modelling.predict_high_shut_in(spark, larger_sample_dir, output.path)
    risk, labels = np.array(
        collect_rows(scores_df.filter("next_high IS NOT NULL"), "risk", "next_high")
    ).T
    auc = (np.sign(risk[labels == 1][:, None] - risk[labels == 0]).mean() + 1) / 2
    relative_brier_score = np.mean((risk - labels) ** 2) / labels.var()
    assert auc >= 0.75 and relative_brier_score <= 0.85
    assert list(read_json_report(output, "risk_quality").values()) == pytest.approx(
        [len(risk), auc, relative_brier_score]
    )
    for cutoff in (month("2024-01"), month("2025-03")):
        as_of_rows = [
            row
            for row in read_table_rows(larger_sample_dir)
            if row["production_month"] <= cutoff
        ]
        as_of_scores_df = modelling.predict_high_shut_in(
            spark, tables(production_by_field=as_of_rows)
        ).drop("next_high")
        assert collect_rows(as_of_scores_df) == collect_rows(
            scores_df.filter(scores_df.production_month <= cutoff).drop("next_high")
        )


def test_models_return_default_predictions_without_training_data(spark, tables):
    production_by_month = {
        "2024-01": 75,
        "2024-02": 74.999,
        "2024-03": 75,
        "2024-04": None,
        "2024-06": 100,
    }
    rows = [
        field_row(month(period), "Alder", kbd, 100, shut_in_reason="Leak")
        for period, kbd in production_by_month.items()
    ]
    data_dir = tables(production_by_field=rows)
    scored_rows = collect_rows(modelling.predict_high_shut_in(spark, data_dir))
    assert [row[3:] for row in scored_rows] == [
        (0.5, True),
        (0.5, False),
        (0.5, None),
        (0.5, None),
    ]
    causes_df = modelling.classify_shut_in_cause(spark, data_dir)
    assert (
        collect_rows(causes_df, "stated_cause", "predicted_cause")
        == [("leak", None)] * 3
    )


def test_cause_classifier_beats_baseline_without_label_leakage(
    spark, larger_sample_dir, tables, output
):
    predictions_df = modelling.classify_shut_in_cause(
        spark, larger_sample_dir, output.path
    )
    eval_rows = collect_rows(
        predictions_df.filter("stated_cause IS NOT NULL"),
        "stated_cause",
        "predicted_cause",
    )
    accuracy = np.mean([stated == predicted for stated, predicted in eval_rows])
    majority_class_accuracy = max(
        Counter(stated for stated, _ in eval_rows).values()
    ) / len(eval_rows)
    report = read_json_report(output, "cause_accuracy")
    assert accuracy >= majority_class_accuracy + 0.15
    assert (
        report["model_accuracy"] == pytest.approx(accuracy)
        and 0 < report["baseline_accuracy"] <= majority_class_accuracy
    )
    masked_rows = [
        row
        | {
            "shut_in_reason": (
                (row["shut_in_reason"] or "").upper()
                if row["production_month"].year < 2024
                else "x"
            )
        }
        for row in read_table_rows(larger_sample_dir)
    ]
    masked_predictions_df = modelling.classify_shut_in_cause(
        spark, tables(production_by_field=masked_rows)
    )
    assert collect_rows(masked_predictions_df.drop("stated_cause")) == collect_rows(
        predictions_df.drop("stated_cause")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "larger_sample_dir"])
def test_clusters_are_compact_and_ordered_by_mean_offline_share(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shares_by_field = group_by_key(
        ((row["territory"], row["field_name"]), s)
        for row, s in iter_offline_shares(read_table_rows(data_dir))
    )
    eligible_shares = {
        key: np.array(values)
        for key, values in sorted(shares_by_field.items())
        if len(values) >= 24
    }
    rows = collect_rows(modelling.cluster_field_reliability(spark, data_dir))
    features = np.array([row[2:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert [row[:2] for row in rows] == list(eligible_shares)
    assert features == pytest.approx(
        np.array(
            [(s.mean(), s.std(), (s > 0.25).mean()) for s in eligible_shares.values()]
        ),
        abs=1e-9,
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert all(a <= b for a, b in itertools.pairwise(centroids[:, 0]))
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tables):
    kbd_by_field = {"Alder": 100, "Birch": 100, "Cedar": 10}
    rows = [
        field_row(period, name, kbd, 100)
        for name, kbd in kbd_by_field.items()
        for period in months("2020-01", 24)
    ]
    clusters_df = modelling.cluster_field_reliability(
        spark, tables(production_by_field=rows)
    )
    assert collect_rows(clusters_df, "field_name", "cluster") == [
        ("Alder", 0),
        ("Birch", 0),
        ("Cedar", 1),
    ]
