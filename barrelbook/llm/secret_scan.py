"""Secret detection using known credential patterns and randomness tests.

A long token is treated as a secret unless the ``randomness`` tests reject it as non-random. A corpus has billions of
tokens, so many real keys would be rejected by chance at any fixed significance level. The Benjamini-Hochberg procedure
therefore sets the threshold to control the false discovery rate: the expected fraction of rejected tokens that are
actually random. Test power grows with token length, so each stratum (encoding and length band) has its own threshold.
"""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline

from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_list_array,
    to_struct_array,
    unique_column_name,
    text_of,
    with_struct_fields,
)
from barrelbook.llm.randomness import (
    ENCODINGS,
    MIN_TOKEN_LENGTH,
    Tokens,
    run_randomness_tests,
)
from barrelbook.operators.columns import with_column_no_pushdown

PLACEHOLDER = "[SECRET]"

# Regex and minimum secret length for each known format. The last capture group is the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Inclusive lower bound of each token length band.
LENGTH_BANDS = (MIN_TOKEN_LENGTH, 20, 24, 32, 48, 64, 128)

# P-values are rounded up to this grid, so the histogram stays small regardless of corpus size.
_P_VALUE_GRID = 2.0 ** (np.arange(-511, 1) / 8)

_NUM_STRATA = len(ENCODINGS) * len(LENGTH_BANDS)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class _Finding(NamedTuple):
    start: int
    kind: int
    end: int
    secret_start: int


def calibrate_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.01, text: str = "text"
) -> np.ndarray:
    """Return the p-value at or below which a token is rejected as non-random, for each encoding and length band.

    Uses all distinct tokens across all documents. A stratum with no tokens gets a threshold that rejects nothing.
    """
    bin_udf = make_kernel_udf(
        _bin_tokens, "array<struct<token: bigint, stratum: bigint, step: bigint>>"
    )
    histogram = (
        documents.select(inline(bin_udf(text_of(text))))
        .distinct()
        .groupBy("stratum", "step")
        .count()
        .toArrow()
    )
    counts = np.zeros((_NUM_STRATA, len(_P_VALUE_GRID)))
    counts[histogram["stratum"].to_numpy(), histogram["step"].to_numpy()] = histogram[
        "count"
    ].to_numpy()
    ranks = counts.cumsum(axis=1)
    is_significant = _P_VALUE_GRID <= false_discovery_rate * ranks / np.maximum(
        ranks[:, -1:], 1
    )
    return np.where(is_significant, _P_VALUE_GRID, -1).max(axis=1)


def find_secrets(
    documents: DataFrame, thresholds: np.ndarray | None = None, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: each one's ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start, then kind.

    Each of the ``SECRET_PATTERNS`` contributes its leftmost non-overlapping matches. Random tokens are added unless
    contained in a match. ``thresholds`` defaults to ``calibrate_thresholds`` on the same documents. Texts are never
    truncated or shuffled. Null and empty texts have no secrets.
    """
    kernel = partial(
        _list_secrets,
        (
            calibrate_thresholds(documents, text=text)
            if thresholds is None
            else thresholds
        ),
    )
    result_schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_struct_fields(
        documents, make_kernel_udf(kernel, result_schema)(text_of(text))
    )


def redact_secrets(
    documents: DataFrame,
    levels: np.ndarray | None = None,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` with ``PLACEHOLDER``, merging overlapping or adjacent ones.

    For assignments, only the value is redacted. If given, the ``length`` column is updated for each redacted text.
    All other values, including null texts, are unchanged.
    """
    kernel = partial(
        _redact,
        calibrate_thresholds(documents, text=text) if levels is None else levels,
    )
    redacted_column = unique_column_name(documents, "redacted")
    updates = {text: coalesce(redacted_column, text)}
    if length:
        updates[length] = coalesce(F.length(redacted_column), length)
    redacted_df = with_column_no_pushdown(
        documents, redacted_column, make_kernel_udf(kernel, "string")(text_of(text))
    )
    return redacted_df.withColumns(updates).drop(redacted_column)


def _assign_strata(tokens: Tokens) -> np.ndarray:
    bands = np.searchsorted(LENGTH_BANDS, tokens.ends - tokens.starts, "right") - 1
    return tokens.encodings * len(LENGTH_BANDS) + bands


def _bin_tokens(texts: pa.Array) -> pa.Array:
    tokens = run_randomness_tests(texts)
    bin_indices = np.searchsorted(_P_VALUE_GRID, tokens.p_values)
    binned_tokens = to_struct_array(
        token=tokens.hashes.view(np.int64),
        stratum=_assign_strata(tokens),
        step=bin_indices,
    )
    return to_list_array(
        np.searchsorted(tokens.rows, np.arange(len(texts) + 1)), binned_tokens
    )


def _scan_texts(levels: np.ndarray, texts: pa.Array) -> list[list[_Finding]]:
    findings_by_row: list[list[_Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in enumerate(SECRET_PATTERNS.values()):
        # Pre-filter with Arrow: few texts match, and searching them all in Python would be much slower.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    findings_by_row[row].append(
                        _Finding(
                            match.start(),
                            kind,
                            match.end(),
                            match.start(match.lastindex),
                        )
                    )
    tokens = run_randomness_tests(texts)
    is_random = tokens.p_values > levels[_assign_strata(tokens)]
    for row, start, end in np.column_stack([tokens.rows, tokens.starts, tokens.ends])[
        is_random
    ].tolist():
        findings_by_row[row].append(_Finding(start, len(SECRET_PATTERNS), end, start))
    return [
        _drop_covered_tokens(findings) if findings else findings
        for findings in findings_by_row
    ]


def _drop_covered_tokens(findings: list[_Finding]) -> list[_Finding]:
    filtered_findings, covered_end = [], 0
    for finding in sorted(
        findings, key=lambda finding: (finding.start, finding.kind, -finding.end)
    ):
        if finding.kind < len(SECRET_PATTERNS) or finding.end > covered_end:
            filtered_findings.append(finding)
            covered_end = max(covered_end, finding.end)
    return filtered_findings


def _list_secrets(levels: np.ndarray, texts: pa.Array) -> pa.Array:
    spans = [
        [(SECRET_KINDS[kind], start, end) for start, kind, end, _ in findings]
        for findings in _scan_texts(levels, texts)
    ]
    return to_struct_array(secrets=pa.array(spans, pa.list_(_SPAN_TYPE)))


def _redact(levels: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each redacted text, or null if it has no secrets, to avoid sending unchanged texts back to the JVM."""
    findings_by_row = _scan_texts(levels, texts)
    return pa.array(
        [
            _mask(text.as_py(), findings) if findings else None
            for text, findings in zip(texts, findings_by_row)
        ],
        pa.string(),
    )


def _mask(text: str, findings: list[_Finding]) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
