"""Compare each job with its reference SQL statement on the smallest sample and on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barrelbook.jobs import DATED_JOBS, JOBS
from barrelbook.statements import has_statement
from tests.support import assert_matches_statement

JOBS_WITH_STATEMENTS = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(spark, request):
    """Yield a comparison future per selected job. Jobs on small tables mostly wait, so several run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> int:
        return assert_matches_statement(
            DATED_JOBS[name](spark, data_dir), name, data_dir
        )

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_only_serving_heuristic_approximate_and_model_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_STATEMENTS) == {
        "serve_live_database",
        "guess_free_form_months",
        "guess_memo_months",
        "approx_active_fields",
        "approx_shut_in_quantiles",
        "fit_decline_curves",
        "production_level_shifts",
        "forecast_national_production",
        "predict_high_shut_in",
        "classify_shut_in_cause",
        "cluster_field_reliability",
    }
