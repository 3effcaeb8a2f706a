"""Tests for secret scanning and its trigram queries. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.queries import secret_spans
from cardloom.llm.secret_scan import (
    RULES,
    SecretRule,
    candidates,
    find_secrets,
    build_trigram_index,
)
from cardloom.llm.trigram_queries import TrigramQuery, build_trigram_query
from tests.comparing import index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    documents,
    with_clashing_columns,
)

FAKE_SECRET_TEXTS = [
    "😀é API_Key' : 'notarealvalue0123' then token=short and PassWd=made.up.for.tests",
    "token=secret: swallowedbyfailedmatch",
    "AKIA" + "X" * 13 + " AKIA" + "TEST" * 4 + " akia" + "TEST" * 4,
    "0123456789abcde 0123456789abcdef secret=00000000000000000000",
    "-----BEGIN TEST PRIVATE KEY----- ghp_" + "x" * 36 + " xoxb-" + "x" * 10,
    "sk_live_" + "x" * 16 + " AIza" + "x" * 35 + " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "see ftp://nobody:madeup@example.org",
    *("x" * (1024 - shift) + "token=madeupmadeupmadeup" for shift in range(6)),
]


def reference_secret_scan(text: str | None, rules=RULES) -> list[dict]:
    secrets = [
        {"kind": rule.kind, "start": match.start(), "end": match.end()}
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(secrets, key=lambda secret: secret["start"])


def holds(query: TrigramQuery, text: str) -> bool:
    return all(trigram in text.lower() for trigram in query.trigrams) and all(
        any(holds(option, text) for option in choice) for choice in query.choices
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é", r"\d"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert holds(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_extracts_required_trigrams_from_pattern():
    assert build_trigram_query("AKIA[A-Z0-9]+") == TrigramQuery(
        frozenset({"aki", "kia"})
    )
    or_query = build_trigram_query("(secret|api_?key)=")
    assert holds(or_query, "APIKEY=") and not holds(or_query, "api secret key=")
    assert not build_trigram_query("[0-9a-f]{16,}").mentioned()
    assert not build_trigram_query(r"abc\p{L}").mentioned()


def test_only_documents_with_required_trigrams_are_candidates(spark):
    docs = documents(
        spark, ["no such thing", "a token", "tok oke", "AKIA", "0123456789abcdef"]
    )
    assert sorted(
        candidates(build_trigram_index(docs), RULES).select("rules").collect()
    ) == [
        ([0],),
        ([1],),
    ]


@pytest.mark.parametrize("use_whole_index", [False, True])
def test_indexed_scan_matches_brute_force(harsh_spark, use_whole_index):
    texts = [
        *FAKE_SECRET_TEXTS,
        *EDGE_CASE_TEXTS,
        FAKE_SECRET_TEXTS[0],
        "é 0123456789abcdef" * 3000,
    ]
    docs = with_clashing_columns(
        documents(harsh_spark, texts, ids=[None, 1, 1] * len(texts))
    )
    postings = build_trigram_index(docs) if use_whole_index else None
    actual = records(find_secrets(docs, postings=postings))
    assert len(actual) == len(texts)
    for row in actual:
        assert row["secrets"] == reference_secret_scan(row["text"])
        assert all(row[name] == name for name in CLASHING_NAMES if name != "secrets")
    kinds = {secret["kind"] for row in actual for secret in row["secrets"]}
    assert kinds == {rule.kind for rule in RULES}


def test_handles_rules_without_trigrams_and_empty_tables(spark):
    [row] = records(
        find_secrets(documents(spark, ["ab 12"]), [SecretRule("pin", r"\d+")])
    )
    assert row["secrets"] == [{"kind": "pin", "start": 3, "end": 5}]
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_scan_matches_reference_without_python_udfs(
    spark, data_dir, sample_texts
):
    def format_spans(secrets: list[dict]) -> str:
        return ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)

    result = secret_spans(spark, data_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    actual = index_by_key(result, "doc_id")
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        base_secrets = reference_secret_scan(
            text, [*RULES[:2], SecretRule("hex", "[0-9a-f]+", min_length=16)]
        )
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(format_spans(base_secrets).encode()).hexdigest()
        )
        assert actual[doc_id]["n_hex"] == sum(
            secret["kind"] == "hex" for secret in base_secrets
        )
        assert actual[doc_id]["spans"] == format_spans(reference_secret_scan(text))
