"""Test secret scanning against Python's regex engine. All credentials in this file are fake."""

import random
import re

import pytest

from farfield.llm import secret_scan
from farfield.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, Rule, find_secrets
from farfield.llm.trigrams import ANY_TEXT, trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "\u017fecret",
        "to\u212aen",
    ),
    *("=", " : ", '"', "'", " ", "\n"),
    *(
        "AKIA",
        "akia",
        "MADEUP1",
        "0123abcd",
        "cafe",
        "x/y+z",
        "é🙂",
        "ghp_" + "made1up" * 5,
        "db://me:made-up@host",
    ),
]


def brute_force_scan(text, rules=GENERIC_RULES + FORMAT_RULES):
    findings = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": kind, "start": start, "end": end} for start, _, end, kind in findings
    ]


def may_match(pattern, text):
    query = trigram_query(pattern)
    return query == ANY_TEXT or query.evaluate(text.lower().__contains__)


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query(r"\bAKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    texts = ["apikey", "API_KEY", "api key", "token", "toke"]
    assert [may_match("(?i)api_?key|token", text) for text in texts] == [
        True,
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{16}",
        "abc|d",
        "(abc)*",
        "[^abc]{5}",
        r"\p{L}abc",
        "[a-c&&b]xyz",
        "(?iu)ssss",
    ],
)
def test_rule_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == ANY_TEXT


def test_trigram_query_has_no_false_negatives_on_random_patterns():
    rng = random.Random(6)

    def generate_pattern(depth):
        atoms = ["a", "b", "C", "ab", "[ab]", "[^a]", ".", "é", "(?!b)"]
        atoms += (
            [f"(?:{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"] * 2
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{1,3}", "{4,}"]
        return "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}"
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("abCé", [4, 4, 2, 1], k=9)) for _ in range(150)]
    for pattern in (generate_pattern(1) for _ in range(200)):
        query = trigram_query(pattern)
        matching_texts = filter(re.compile(pattern).search, texts)
        assert query == ANY_TEXT or all(
            query.evaluate(text.lower().__contains__) for text in matching_texts
        ), pattern


def test_findings_match_brute_force_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 7)
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret = made-up-but-hidden",
        "🙂 0123456789abcdef " * 3000,
        "token = " + "a" * 100_000,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(600)]
    findings_df = find_secrets(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert collect_sorted_rows(findings_df) == [
        (doc_id, brute_force_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(findings_df))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, ["a pin", "none", "pin", "pin"], ids=[None, None, 1, 1]
    )
    rules = [Rule("pin", "pin")]
    findings_df = find_secrets(docs_df, rules).selectExpr("doc_id", "secrets.start")
    assert collect_sorted_rows(findings_df) == [
        (1, [0]),
        (1, [0]),
        (None, []),
        (None, [2]),
    ]
    assert (
        collect_sorted_rows(
            find_secrets(create_documents_df(spark, []), GENERIC_RULES[2:])
        )
        == []
    )
