"""Generate small synthetic test tables with ties, nulls, duplicates, extreme values and malformed text."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from tests.support import (
    field_row,
    months,
    national_row,
    price_row,
    quota_row,
    response_row,
    series_line,
)

TERRITORIES = ["T", "T", "T", "t", "T ", "Ü"]
STORED_NAMES = [
    "Alder",
    "Alden",
    "Birch",
    "O'Kel",
    "Élan Deep",
    "Zed",
    "Ash-2A",
    "\U00010400x",
    "Ａx",
]
REPORTED_NAMES = [
    *STORED_NAMES,
    *[
        "ALDER",
        " alder\xa0",
        "\tAlder",
        "Alde",
        "Ald",
        "Al",
        "Alders",
        "Bircj",
        "o'kel",
        "élan  deep",
        "Elan Deep",
    ],
    *["", " ", None, "N" * 100, "N" * 101, "é" * 100],
]
OPERATORS = [
    "Ace",
    "Ace/Bolt",
    "Bolt / Crest",
    "Dune",
    "Dune/",
    "/",
    "Echo/Echo",
    "Fir/Gale/Crest",
    "",
    None,
]
GRADES = ["Light", "Light", "Light", "Heavy", None]
REASONS = [None, None, "Storm", " STORM : swell", 'Leak: a, "b"\nc', ":", "", "leak"]
MONTH_TEXTS = [
    *[
        "2025-05",
        "2025-6",
        "2025-07-31",
        "8/2025",
        "SEP-2025",
        "october 2025",
        "2025/11/3",
        "12/31/2025",
        "May 2025",
    ],
    *[
        "Jan 2026",
        "29 Feb 2024",
        "2026-03-01 23:59:59",
        "\xa02026-04\t",
        "2026-11",
        "2010-01",
        "2025-05",
        "2025-05",
    ],
    *[
        "29 Feb 2025",
        "2025-13",
        "2025-02-30",
        "2025-05-01 25:00:00",
        "Sept-2025",
        "June-2025",
        "25-05",
        "",
        None,
    ],
]
NUMBER_TEXTS = [
    *[
        "0",
        "-0",
        "5",
        "75",
        "90",
        "100",
        "250",
        "2000",
        "3000",
        "+12.5",
        "12.",
        ".5",
        "1.25e2",
        " 120.0005\xa0",
    ],
    *[
        "100.005",
        "110.004999999999999999",
        "4.999",
        "250.001",
        "2000.0001",
        "-1",
        "-0.0004",
        "150",
        "200",
        "125",
    ],
    *[
        "9999999.9994",
        "9999999.9995",
        "-99999999.995",
        "2.5E9",
        "1e999",
        "1,234",
        "NaN",
        "inf",
        "120d",
        "",
        None,
    ],
]
PERIODS = [
    "2025-05",
    "2025-5",
    "2025-06",
    "2026-11",
    "2009-12",
    "2010-01",
    "2025-05-01",
    "2025-13",
    " 2025-05",
    None,
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        "<html>",
        "[]",
        "null",
        '{"response": {"data": [{"period": "2025-05", "value": 60}',
    ],
    *[
        '{"response": {"data": []}} x',
        '{"Response": {"data": [1]}}',
        '{"response": {"data": {}}}',
        "{'response': 1}",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    series_lines = [
        _random_series_line(random) | {"line_id": line_id} for line_id in range(200)
    ]
    responses = [
        _random_response(random) | {"response_id": response_id}
        for response_id in range(60)
    ]
    return {
        "api_responses": responses + responses[::7],
        "report_files": [_random_file(random) for _ in range(80)],
        "series_lines": series_lines + series_lines[::5],
        "field_lines": [_random_field_line(random) for _ in range(1200)],
        "quota_lines": [_random_quota_line(random) for _ in range(200)],
        "spot_prices": _random_price_rows(random),
        "national_production": _random_national_rows(random),
        "production_quotas": _random_quota_rows(random),
        "production_by_field": _random_field_rows(random),
    }


def _random_received_at(random: Random) -> dict:
    return {
        "received_at": datetime(2026, 7, 1)
        + timedelta(days=random.randrange(184), seconds=random.choice([0, -1]))
    }


def _random_audit_columns(random: Random) -> dict:
    return {
        "source": random.choice(["old", "EIA", None]),
        "created_at": random.choice([datetime(2020, 1, 1), None]),
    }


def _sample_months(
    random: Random, start: str, count: int, fraction: float = 0.9
) -> list:
    return [period for period in months(start, count) if random.random() < fraction]


def _random_price_rows(random: Random) -> list[dict]:
    return [
        price_row(
            period,
            0 if period.month == 12 else random.randrange(4000, 9000) / 100,
            series_id=series_id,
            **_random_audit_columns(random),
        )
        for series_id in ("MARKER", "T")
        for period in _sample_months(random, "2013-06", 157)
    ]


def _random_national_rows(random: Random) -> list[dict]:
    value_generators = {
        "T": lambda: random.choice(
            [None, 0, -5, 800, 1000, 1000.5, 1234.56, 1600, 2000, 2400]
        ),
        "t": lambda: 500,
        "N": lambda: random.randrange(90000, 110000) / 100,
    }
    return [
        national_row(
            period,
            generate_value(),
            territory=territory,
            **_random_audit_columns(random),
        )
        for territory, generate_value in value_generators.items()
        for period in _sample_months(random, "2013-01", 162, 0.97)
    ]


def _random_quota_rows(random: Random) -> list[dict]:
    values = [None, 0, -10, 100, 160, 200, 200.01, 400, 800, 5000]
    return [
        quota_row(
            period,
            random.choice(values),
            random.choice(values),
            territory=territory,
            **_random_audit_columns(random),
        )
        for territory in ("T", "Ü", "Q")
        for period in _sample_months(random, "2023-01", 42)
    ]


def _random_field_rows(random: Random) -> list[dict]:
    rows = []
    for territory in ("T", "t", "Ü"):
        for name in STORED_NAMES:
            production_values = random.choice(
                [
                    [None],
                    [75],
                    [0],
                    *[[None, 0, -1, 50, 74.999, 75, 75.005, 76, 90, 900]] * 5,
                ]
            )
            capacities = random.choice(
                [[None], [100], [100], [None, 0, -20, 80, 100, 100, 100.005]]
            )
            operators = random.sample(OPERATORS, 2)
            for period in _sample_months(random, "2023-01", random.randrange(30, 43)):
                attributes = {
                    "operator": operators[random.random() < 0.2],
                    "crude_grade": random.choice(GRADES),
                    "shut_in_reason": random.choice(REASONS),
                }
                measures = random.choice(production_values), random.choice(capacities)
                rows.append(
                    field_row(
                        period,
                        name,
                        *measures,
                        territory=territory,
                        **attributes,
                        **_random_audit_columns(random),
                    )
                )
    return rows


def _random_field_line(random: Random) -> dict:
    is_hot_key = random.random() < 1 / 3
    return field_row(
        "2025-05" if is_hot_key else random.choice(MONTH_TEXTS),
        "Alder" if is_hot_key else random.choice(REPORTED_NAMES),
        random.choice(NUMBER_TEXTS),
        random.choice(NUMBER_TEXTS),
        territory="T" if is_hot_key else random.choice(TERRITORIES),
        operator=random.choice([*OPERATORS, " ace/BOLT e&p ", "O" * 101]),
        crude_grade=random.choice([*GRADES, "LIGHT ", "É" * 50, "G" * 51]),
        shut_in_reason=random.choice([*REASONS, "R" * 200, "R" * 201]),
        **_random_received_at(random),
    )


def _random_quota_line(random: Random) -> dict:
    values = (
        random.choice(MONTH_TEXTS),
        random.choice(NUMBER_TEXTS),
        random.choice(NUMBER_TEXTS),
    )
    return quota_row(
        *values, territory=random.choice(TERRITORIES), **_random_received_at(random)
    )


def _random_series_line(random: Random) -> dict:
    feed = random.choice(["price", "price", "production", "production", "Price"])
    values = random.choice(PERIODS), random.choice(NUMBER_TEXTS)
    return series_line(
        feed,
        *values,
        series_key=random.choice(TERRITORIES),
        **_random_received_at(random),
    )


def _random_response(random: Random) -> dict:
    def random_record():
        attributes = {
            "period": random.choice([*PERIODS, 2025]),
            "value": random.choice(
                [*NUMBER_TEXTS, 120, 100.005, 1e2, True, {"value": 120}]
            ),
            "countryRegionId": random.choice([*TERRITORIES, None]),
            "productId": random.choice([53, "53", "53", 57, "053"]),
            "activityId": random.choice([1, "1", "1", 2]),
            "unit": random.choice(["kb/d", "kb/d", "kt", None]),
        }
        return (
            attributes
            if random.random() < 0.9
            else random.choice([None, 7, "text", [1], {}])
        )

    row = response_row(
        [random_record() for _ in range(random.choice([0, 3, 40, 40]))],
        random.choice(["monthly", "monthly", "monthly", "annual"]),
        endpoint=random.choice(["seriesid", "international", "international", "other"]),
        series_id=random.choice(["MARKER", "MARKER", "T", None]),
        http_status=random.choice([200] * 8 + [503, None]),
        **_random_received_at(random),
    )
    return (
        row | {"body": random.choice(MALFORMED_BODIES)}
        if random.random() < 0.25
        else row
    )


def _random_file(random: Random) -> dict:
    feed = random.choice(["field", "quota", "price", "production"])
    layer = random.choice(["raw"] * 5 + ["processed"])
    line = {"field": _random_field_line, "quota": _random_quota_line}.get(
        feed, _random_series_line
    )
    lines = [
        line(random) | {"remarks": random.choice(["", "a,b", "N/A"])}
        for _ in range(random.randrange(1, 25))
    ]
    columns = [
        name
        for name in lines[0]
        if name not in ("territory", "received_at", "feed", "series_key")
    ]
    random.shuffle(columns)
    columns = random.choice([columns] * 5 + [columns[1:], columns + columns[:1]])
    header = random.choice(
        [columns] * 3 + [[f" {name.replace('_', ' ').title()}" for name in columns]]
    )
    if layer == "processed" and "value" in columns:
        header = [
            {"value": "price_usd" if feed == "price" else "production_kbd"}.get(
                name, name
            )
            for name in columns
        ]
        lines = [
            line
            | {"period": f"{line['period']}{random.choice(['-01', '-17', '-32', ''])}"}
            for line in lines
        ]
    buffer = io.StringIO()
    line_end = random.choice(["\n", "\r\n"])
    quoting = random.choice([csv.QUOTE_MINIMAL] * 2 + [csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(header)
    for line in lines[1:]:
        values = [
            (
                line[name]
                if random.random() < 0.95
                else random.choice(["NA", "None", " NA"])
            )
            for name in columns
        ]
        writer.writerow(random.choice([values] * 9 + [values[:-1], values + [""], []]))
    content = random.choice(["", "", "\n", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
    content = random.choice([content] * 10 + [content.rstrip("\r\n")] * 4 + [""])
    return {
        "feed": feed,
        "layer": layer,
        "series_key": random.choice(TERRITORIES),
        "content": content,
    }
