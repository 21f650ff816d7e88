"""Test serving tables and analyses as named views. All feed data, valid and invalid, is synthetic."""

from datetime import date

import pytest

from barrelbook import clock
from barrelbook.errors import UnusableDeliveryError
from barrelbook.plans.dashboard import publish_views
from barrelbook.plans.serve import Database, serve_live_database
from barrelbook.sources.catalog import STORED_TABLES
from barrelbook.sources.workspace import get_checkpoint_folder
from tests.support import (
    field_row,
    month,
    national_row,
    price_row,
    quota_row,
    response_row,
    collect_rows,
)

JANUARY = month("2023-01")
FEBRUARY = month("2023-02")
CSV_HEADER = (
    "production_month,field_name,operator,crude_grade,production_kbd,nameplate_kbd"
)

HISTORY = {
    "spot_prices": [price_row(JANUARY, 60)],
    "national_production": [national_row(JANUARY, 500), national_row(FEBRUARY, 510)],
    "production_quotas": [quota_row(JANUARY, 520, None)],
    "production_by_field": [field_row(JANUARY, "Alder", 60, 100)],
}
INCOMING_FEEDS = {
    "api_responses": [
        response_row(
            [{"period": "2023-01", "value": 61}, {"period": "2023-02", "value": 70}]
        )
    ],
    "report_files": [
        {"feed": "field", "content": f"{CSV_HEADER}\n2023-01,alder,,,100,100\n"},
        {
            "feed": "field",
            "content": f"{CSV_HEADER}\n2023-02,birch,,,1,3\n",
            "series_key": "U",
        },
    ],
}


def test_views_reflect_loaded_data_and_new_rows_have_current_timestamp(spark, tables):
    started_at = clock.now()
    summary_df = serve_live_database(
        spark, tables(**HISTORY, **INCOMING_FEEDS), as_of=date(2023, 3, 1)
    )
    assert collect_rows(summary_df) == [
        ("monthly_production_price", "T", 2, 2, None, 1010),
        ("national_production", "T", 2, 2, 0, 1010),
        ("national_shut_in_monthly", "T", 1, 1, None, 0),
        ("national_shut_in_monthly", "U", 0, 1, None, 2),
        ("price_production_rolling", "T", 1, 2, None, 1010),
        ("production_by_field", "T", 1, 1, 0, 0),
        ("production_by_field", "U", 0, 1, 1, 2),
        ("production_quotas", "T", 1, 1, 0, None),
        ("quota_compliance", "T", 1, 1, None, None),
        ("shut_in_detail", "T", 1, 0, None, None),
        ("shut_in_detail", "U", 0, 1, None, 2),
        ("spot_prices", "MARKER", 1, 2, 1, 131),
        ("top_fields_recent", "T", 1, 1, None, 100),
        ("top_fields_recent", "U", 0, 1, None, 1),
    ]
    assert (
        started_at
        <= spark.sql("SELECT max(created_at) FROM spot_prices").first()[0]
        <= clock.now()
    )


def test_strict_load_reports_invalid_input_and_leaves_tables_and_views_unchanged(
    spark, tables, output
):
    bad_file = {
        "report_files": [
            *INCOMING_FEEDS["report_files"],
            {"feed": "quota", "content": "quota_month\n"},
        ]
    }
    bad_response = {
        "api_responses": [
            *INCOMING_FEEDS["api_responses"],
            response_row([], http_status=503),
        ]
    }
    bad_file_dir = tables(**HISTORY, **INCOMING_FEEDS | bad_file)
    for _ in range(2):
        with pytest.raises(
            UnusableDeliveryError, match="File 3 lacks the columns quota_kbd,actual_kbd"
        ):
            serve_live_database(spark, bad_file_dir, output.path, strict=True)
    with pytest.raises(
        UnusableDeliveryError, match="Response 2 is unusable: http_error"
    ):
        Database(spark, output.path).load(
            tables(**INCOMING_FEEDS | bad_response), strict=True
        )
    assert [output.table(table).version().number for table in STORED_TABLES] == [
        1,
        1,
        1,
        1,
    ]
    assert collect_rows(spark.sql("SELECT price_usd FROM spot_prices")) == [(60,)]
    assert collect_rows(
        spark.sql("SELECT total_shutin_kbd FROM national_shut_in_monthly")
    ) == [(40,)]


def test_publish_views_does_not_materialize_views(spark, sample_dir):
    checkpoints_before = get_checkpoint_folder(spark).names()
    publish_views(spark, sample_dir)
    assert get_checkpoint_folder(spark).names() == checkpoints_before
