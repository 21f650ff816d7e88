"""Tests for secret scanning. All keys, passwords and tokens here are fake test data."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barrelbook.llm import randomness
from barrelbook.llm.jobs import secret_findings
from barrelbook.llm.ragged import raw_bytes
from barrelbook.llm.randomness import ENCODINGS, run_randomness_tests
from barrelbook.llm.secret_scan import (
    LENGTH_BANDS,
    calibrate_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_single_pass,
    collect_by_text,
    create_documents_df,
    write_corpus,
)
from tests.support import collect_rows

NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrt",
    "getElementsByTagNameNS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "a1a1a1a1a1a1a1a1a1",
    "usr/local/share/documentation",
    "MAX_CONNECTIONS_PER_HOST",
    "internationalization",
    "4018709761430345",
]


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding} {length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def find_known_secret_patterns(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (match, "assign")
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        (match, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        (match, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for match, kind in sorted(matches, key=lambda pair: pair[0].start())
    ]


def test_known_pattern_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
    ]
    fragments += ["AKIA", "Q7W8E9R0", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=token: abcdefg", "token=12345", "", None]
    result = secret_findings(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    ).collect()
    assert len(result) == len(texts) and all(
        map(any, zip(*[row[1:4] for row in result]))
    )
    for row in result:
        expected = find_known_secret_patterns(texts[row.doc_id] or "")
        assert row[1:4] == tuple(
            map("".join(expected).count, ("assign", "access", "hex"))
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected


def test_detects_random_keys_and_ignores_non_secrets(spark):
    secrets = [
        key
        for encoding in ENCODINGS
        for length in (22, 40)
        for key in keys(encoding, length, 50)
    ]
    rows = collect_by_text(
        find_secrets(
            create_documents_df(
                spark, [(0, f"é {token}.") for token in secrets + NON_SECRET_STRINGS]
            )
        )
    )
    detected = {
        text[span.start : span.end]
        for text, row in rows.items()
        for span in row.secrets
    }
    assert len(detected.intersection(secrets)) > 0.97 * len(secrets)
    assert [token for token in NON_SECRET_STRINGS if rows[f"é {token}."].secrets] == []


def test_infers_narrowest_encoding():
    tokens = run_randomness_tests(
        pa.array([keys(encoding, 400, 1)[0] for encoding in ENCODINGS])
    )
    assert tokens.encodings[tokens.ends - tokens.starts == 400].tolist() == list(
        range(len(ENCODINGS))
    )


@pytest.mark.parametrize(
    "check, token",
    [
        (randomness.symbol_uniformity, "aB3Ba3aaB3BBa3aB3aBBa3Ba"),
        (randomness.pooled_uniformity, "Thequickbrownfxjmpsvlazy"),
        (randomness.kind_runs, "QWERTZUIOPasdfghjklm4071"),
        (randomness.serial_correlation, "0123456789ABCstuvwxyzrqp"),
    ],
)
def test_randomness_check_rejects_non_random_token_and_rarely_rejects_random_keys(
    check, token
):
    tokens = raw_bytes(pa.array([token, *keys("base62", 48, 4_000)]))
    p_values = check(tokens, np.array([*ENCODINGS["base62"].encode()]))
    assert p_values[0] < 1e-3
    assert 0.025 < (p_values[1:] < 0.05).mean() < 0.085


def test_thresholds_match_benjamini_hochberg_per_length_band(spark):
    identifiers = [f"someLongNameFor{number}Things" for number in range(1_000, 1_060)]
    tokens = keys("base62", 25, 140) + identifiers
    thresholds = calibrate_thresholds(
        create_documents_df(
            spark, [(0, token) for token in tokens + identifiers[:1] * 500]
        ),
        0.05,
    )
    p_values = np.sort(run_randomness_tests(pa.array(tokens)).p_values)
    num_rejected = np.flatnonzero(p_values <= 0.05 * np.arange(1, 201) / 200)[-1] + 1
    stratum = list(ENCODINGS).index("base62") * len(LENGTH_BANDS) + LENGTH_BANDS.index(
        24
    )
    assert 0.9 < thresholds[stratum] / (0.05 * num_rejected / 200) <= 1
    assert np.flatnonzero(thresholds >= 0).tolist() == [stratum]


def test_redaction_masks_each_secret_once_and_preserves_other_data(spark):
    digest = keys("hex", 40, 1)[0]
    key = keys("base62", 40, 1)[0]
    rows = [
        (1, f'🙂 token = "{digest}" and {key}'),
        (2, f"{digest} first"),
        *EDGE_CASE_ROWS,
    ]
    corpus_df = create_documents_df(spark, rows, "_redacted0").selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_secrets(corpus_df, length="n_chars")
    assert redacted_df.dtypes == corpus_df.dtypes
    assert collect_rows(redacted_df.filter("doc_id < 3"), "text", "n_chars") == [
        ("[SECRET] first", 14),
        ('🙂 token = "[SECRET]" and [SECRET]', 33),
    ]
    assert collect_rows(redacted_df.filter("n_chars = -1")) == collect_rows(
        corpus_df.filter("(doc_id < 3) IS NOT TRUE")
    )


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    text_with_secret = f"{LONG_TEXT} password=hunter2"
    findings_df = find_secrets(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, text_with_secret)], "secrets", "token", "step"
        )
    )
    assert findings_df.count() == len(EDGE_CASE_ROWS) + 1
    assert [row.secrets for row in findings_df.collect() if row.secrets] == [
        [("assign", len(text_with_secret) - 16, len(text_with_secret))]
    ]
    assert_single_pass(findings_df)
    assert find_secrets(create_documents_df(spark, [])).count() == 0
