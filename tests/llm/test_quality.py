"""Tests for the quality rules and line classifier. Junk and boilerplate text is synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from cardloom.llm.fitting import LinearChainCRF
from cardloom.llm.quality import PRIOR_MODEL, assess_quality, fit_line_model
from cardloom.llm.queries import quality_verdicts
from cardloom.llm.tables import LABELS_SCHEMA, read_documents, read_labels
from tests.comparing import index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.made_up import make_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BOILERPLATE_LINES = [
    "Home",
    "About us",
    "Products",
    "Log in",
    "News | Sport | Weather",
    "We use cookies here.",
]


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assess_texts(spark, texts, model=PRIOR_MODEL) -> list[dict]:
    return records(
        documents(spark, texts)
        .select(assess_quality("text", model).alias("v"))
        .select("v.*")
    )


def chain_score(model: LinearChainCRF, features: np.ndarray, labels: tuple) -> float:
    transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
    return features @ model.weights @ labels + transition_score


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    labels = read_labels(spark, data_dir).where("doc_id % 3 > 0")
    return fit_line_model(read_documents(spark, data_dir), labels)


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    scores = {
        labels: chain_score(model, features, labels)
        for labels in product((0, 1), repeat=7)
    }
    best = max(scores, key=scores.get)
    assert (
        tuple(model.decode(np.tile(features, (2, 1)), np.array([0, 7, 7, 14])))
        == best * 2
    )

    loss, gradient = model.loss(features[None], np.array([best]))
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[best]
    )
    delta = 1e-6 * rng.normal(size=7)
    perturbed = LinearChainCRF(
        model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
    )
    loss_delta = perturbed.loss(features[None], np.array([best]))[0] - loss
    assert loss_delta == pytest.approx(gradient @ delta, rel=1e-3)


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "é#",
        "abcdefgh",
        "abcdefghi",
        "a\0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) * 2 for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, random_sentence(rng, 100_000)]
    for text, actual in zip(texts, assess_texts(spark, texts), strict=True):
        assert actual.items() >= reference_counts(text).items()
        assert not (actual["base_failed"] and actual["kept"])
    assert assess_texts(spark, []) == []


def test_heading_gets_same_label_as_adjacent_lines(spark, trained):
    rng = random.Random(2)
    article = [random_sentence(rng, 60), "", "Our story", random_sentence(rng, 50)]
    for model in (PRIOR_MODEL, trained):
        mostly_content, mostly_boilerplate = assess_texts(
            spark,
            [
                "\n".join(BOILERPLATE_LINES + article),
                "\n".join([*BOILERPLATE_LINES, random_sentence(rng, 7)]),
            ],
            model,
        )
        assert mostly_content["is_content"] == [False] * len(BOILERPLATE_LINES) + [
            True,
            False,
            True,
            True,
        ]
        assert mostly_content["kept"] and 0.8 < mostly_content["content_share"] < 1
        assert not mostly_boilerplate["base_failed"] and not mostly_boilerplate["kept"]


def test_held_out_accuracy_meets_threshold(spark, trained, sample_texts, sample_labels):
    held_out_ids = [doc_id for doc_id in sample_labels if doc_id % 3 == 0]
    predictions = assess_texts(
        spark, [sample_texts[doc_id] for doc_id in held_out_ids], trained
    )
    is_correct = [
        prediction["kept"] == sample_labels[doc_id]["quality"]
        for doc_id, prediction in zip(held_out_ids, predictions)
        if not prediction["base_failed"]
    ]
    assert np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (0, 1, 0), (1, None, 0), (None, 0, 0)]]
)
def test_fit_returns_prior_model_unless_both_classes_are_present(spark, labels):
    docs = with_clashing_columns(documents(spark, ["line\n" * 50, None]))
    assert fit_line_model(docs, make_df(spark, labels, LABELS_SCHEMA)) is PRIOR_MODEL


def test_sample_corpus_counts_match_reference(spark, data_dir, sample_texts):
    actual = index_by_key(quality_verdicts(spark, data_dir), "doc_id")
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        assert actual[doc_id].items() >= reference_counts(text).items()
