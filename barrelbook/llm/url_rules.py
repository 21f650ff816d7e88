"""URL filtering with large allowlists and blocklists, evaluating only a few candidate rules per URL.

A *token* is a run of ASCII letters and digits. Each rule is indexed by one token that every matching URL must
contain, choosing the rarest among the input URLs. A URL's tokens are looked up in this inverted index to find its
candidate rules, and only their regular expressions are evaluated, each in linear time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    explode,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    translate,
)

from barrelbook.llm.kernels import (
    make_kernel_udf,
    to_struct_array,
    text_of,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

# Rules are serialised and sent to every task, at about 300 bytes each.
MAX_RULES = 500_000

# Index key for rules without a token, which must be evaluated against every URL.
CATCH_ALL_TOKEN = ""

_TOKEN_SEPARATOR = "[^A-Za-z0-9]+"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_WILDCARDS = {"*": "(?s:.*)", "^": r"(?:\A|\z|[^a-z0-9])", "|": r"(?:\A|\z)"}


@dataclass(frozen=True)
class Rule:
    """Assigns a ``verdict`` to URLs whose ``part`` matches an RE2 ``expression``. All such URLs contain ``tokens``."""

    name: str
    verdict: str
    part: str
    expression: str
    tokens: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or self.part not in (
            "site",
            "host",
            "url",
        ):
            raise ValueError(f"Rule {self.name} can't {self.verdict} by {self.part}")


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.com/en/``, for that host and its subdomains where the path starts with the rule's."""
    host, slash, path = site.partition("/")
    host = host.translate(_ASCII_LOWER)
    expression = (
        r"\A(?:[^/]*\.)?" + re.escape(host) + (re.escape(slash + path) or r"(?:/|\z)")
    )
    return Rule(
        site, verdict, "site", expression, _extract_complete_tokens(f"|{host}/{path}*")
    )


def pattern_rule(verdict: str, pattern: str, part: str = "url") -> Rule:
    """Build a rule that matches a pattern anywhere in the ``url`` or its ``host``, ignoring ASCII case.

    ``*`` matches any text, ``|`` matches the start or end, and ``^`` matches the start, end or a non-token character.
    """
    expression = "".join(
        _WILDCARDS.get(char) or re.escape(char)
        for char in pattern.translate(_ASCII_LOWER)
    )
    return Rule(
        pattern, verdict, part, expression, _extract_complete_tokens(f"*{pattern}*")
    )


def index_rules(
    pages_df: DataFrame, rules: Sequence[Rule], url: str = "url"
) -> dict[str, list[Rule]]:
    """Index each rule by its token that occurs in the fewest URLs, breaking ties by the fewest rules."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that a task can be sent"
        )
    rule_counts = Counter(token for rule in rules for token in rule.tokens)
    rule_tokens_df = pages_df.sparkSession.createDataFrame(
        pa.table({"token": pa.array(list(rule_counts), pa.string())})
    )
    tokens = split(lower(regexp_replace(text_of(url), _TOKEN_SEPARATOR, " ")), " ")
    matched_df = pages_df.select(explode(array_distinct(tokens)).alias("token")).join(
        broadcast(rule_tokens_df), "token"
    )
    url_counts = Counter(dict(matched_df.groupBy("token").count().collect()))
    index = defaultdict(list)
    for rule in rules:
        index[
            min(
                rule.tokens,
                key=lambda token: (url_counts[token], rule_counts[token]),
                default=CATCH_ALL_TOKEN,
            )
        ].append(rule)
    return dict(index)


def classify_urls(
    pages_df: DataFrame, rules: Sequence[Rule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching site ``rule`` and ``pattern``, and resulting ``verdict``.

    The host follows the first ``://``, with A to Z lowercased, and the path extends from there to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule of each type wins, and ties go to
    blocking rules. Site rules take precedence over patterns, and ``default`` applies if nothing matches.
    URLs are never truncated or shuffled.
    """
    url_text = text_of(url)
    host = translate(
        regexp_extract(url_text, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url_text, _HOST_AND_PATH, 2)
    schema = "host string, path string, rule string, verdict string, pattern string"
    classify_udf = make_kernel_udf(
        partial(_apply_rules, index_rules(pages_df, rules, url), default), schema
    )
    return with_struct_fields(pages_df, classify_udf(url_text, host, path))


def find_candidate_rules(
    index: dict[str, list[Rule]], urls: pa.Array
) -> list[tuple[Rule, np.ndarray]]:
    """Look up candidate rules in the index, returning each with the row ids of the URLs it may match."""
    tokens = pc.split_pattern_regex(pc.ascii_lower(urls), _TOKEN_SEPARATOR)
    encoded_tokens = tokens.flatten().dictionary_encode()
    rules_by_code = [
        index.get(token) if token else None
        for token in encoded_tokens.dictionary.to_pylist()
    ]
    codes = encoded_tokens.indices.to_numpy()
    has_rules = np.array([rules is not None for rules in rules_by_code], bool)[codes]
    rows_by_code = pd.Series(
        tokens.value_parent_indices().to_numpy()[has_rules]
    ).groupby(codes[has_rules])
    candidates = [
        (rule, row_ids.unique())
        for code, row_ids in rows_by_code
        for rule in rules_by_code[code]
    ]
    return candidates + [
        (rule, np.arange(len(urls))) for rule in index.get(CATCH_ALL_TOKEN, ())
    ]


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Extract the tokens not adjacent to a ``*``, since the wildcard could extend them."""
    return tuple(
        re.findall(
            r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.translate(_ASCII_LOWER)
        )
    )


def _apply_rules(
    index: dict[str, list[Rule]],
    default: str,
    urls: pa.Array,
    hosts: pa.Array,
    paths: pa.Array,
) -> pa.Array:
    sites = pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type))
    parts = {"site": sites, "host": hosts, "url": pc.ascii_lower(urls)}
    site_names, pattern_names, verdicts = [
        np.full(len(urls), value, object) for value in (None, None, default)
    ]
    for rule, row_ids in sorted(
        find_candidate_rules(index, urls),
        key=lambda candidate: _precedence(candidate[0]),
    ):
        is_match = pc.match_substring_regex(
            parts[rule.part].take(row_ids), rule.expression
        ).to_numpy(zero_copy_only=False)
        (site_names if rule.part == "site" else pattern_names)[
            row_ids[is_match]
        ] = rule.name
        verdicts[row_ids[is_match]] = rule.verdict
    rule, verdict, pattern = [
        pa.array(values, pa.string())
        for values in (site_names, verdicts, pattern_names)
    ]
    return to_struct_array(
        host=hosts, path=paths, rule=rule, verdict=verdict, pattern=pattern
    )


def _precedence(rule: Rule) -> tuple:
    return rule.part == "site", len(rule.name), rule.verdict == BLOCK, rule.name
