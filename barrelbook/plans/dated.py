"""Time-dependent jobs, wrapped to default to the fixed dates that their reference SQL queries assume.

Results don't depend on the current date, so they can be compared across runs or versions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from barrelbook.plans import dashboard, load, refresh, serve
from barrelbook.streaming import field_reports

LOAD_TIME = datetime(2027, 1, 1)
REPORT_DATE = date(2026, 5, 15)


def _with_defaults(
    job: Callable[..., DataFrame], **defaults: date
) -> Callable[..., DataFrame]:
    @wraps(job)
    def wrapper(
        spark: SparkSession, data_dir: str, *args: str, **kwargs: object
    ) -> DataFrame:
        return job(spark, data_dir, *args, **(defaults | kwargs))

    return wrapper


load_prices = _with_defaults(load.load_prices, loaded_at=LOAD_TIME)
load_national_production = _with_defaults(
    load.load_national_production, loaded_at=LOAD_TIME
)
load_quotas = _with_defaults(load.load_quotas, loaded_at=LOAD_TIME)
load_field_production = _with_defaults(load.load_field_production, loaded_at=LOAD_TIME)
resume_stopped_load = _with_defaults(load.resume_stopped_load, loaded_at=LOAD_TIME)
refresh_database = _with_defaults(refresh.refresh_database, loaded_at=LOAD_TIME)
load_series_with_fallback = _with_defaults(
    refresh.load_series_with_fallback, loaded_at=LOAD_TIME
)
refresh_shut_in_totals = _with_defaults(
    refresh.refresh_shut_in_totals, loaded_at=LOAD_TIME
)
stream_field_load = _with_defaults(field_reports.stream_field_load, loaded_at=LOAD_TIME)

top_fields_recent = _with_defaults(dashboard.top_fields_recent, as_of=REPORT_DATE)
top_ten_fields = _with_defaults(dashboard.top_ten_fields, as_of=REPORT_DATE)
shut_in_leaderboard = _with_defaults(dashboard.shut_in_leaderboard, as_of=REPORT_DATE)
publish_dashboard = _with_defaults(dashboard.publish_dashboard, as_of=REPORT_DATE)
serve_live_database = _with_defaults(serve.serve_live_database, as_of=REPORT_DATE)
