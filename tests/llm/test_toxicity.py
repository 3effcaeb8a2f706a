"""Tests for lexicon matching and toxicity scoring. All insults and remarks are synthetic."""

import math
import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import toxicity
from cardloom.llm.edit_distance import edit_distance
from cardloom.llm.lexicon import LexiconTrie, allowed_edits
from cardloom.llm.queries import toxicity_scores
from cardloom.llm.tables import LABELS_SCHEMA
from cardloom.llm.toxicity import fit_toxicity
from tests.comparing import assert_same_rows, index_by_key, records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    replace_random_words,
    with_clashing_columns,
)
from tests.made_up import make_df

INSULTS = ["blockhead", "nitwit", "dolt", "nincompoop"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        phrase = (
            " ".join(rng.sample(INSULTS, rng.randint(1, 2))) if is_toxic else "bolt"
        )
        texts.append(f"{random_sentence(rng, 20)} {phrase} {random_sentence(rng, 20)}")
        labels.append((doc_id, 1, int(is_toxic)))
    labels += [labels[0], (None, 1, 1), (1, 1, None), (400, 1, 0), (999, 1, 1)]
    toxic_text = f"{random_sentence(rng, 150)} nitwit dolt"
    labels += [(401 + offset, 1, 1) for offset in range(20)]
    texts += [None, *(replace_random_words(rng, toxic_text, 1) for _ in range(20))]
    docs = with_clashing_columns(documents(spark, texts))
    return fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))


def score_texts(model, *texts: str) -> list[dict]:
    return model.score_texts(pa.array(texts)).to_pylist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé", min_size=1, max_size=9), unique=True),
    st.lists(st.text("abé😀", max_size=10) | st.just("a" * 70)),
)
def test_nearest_term_matches_brute_force_search(terms, words):
    term_indices, edit_counts = LexiconTrie(terms).nearest(pa.array(words, pa.string()))
    for word, term_index, edits in zip(words, term_indices, edit_counts):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [pair for pair in distances if pair[0] <= allowed_edits(len(word))]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


def test_learns_lexicon_without_flagging_similar_benign_words(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)
    [benign] = score_texts(model, "Tighten the bolt, then the other bolt.")
    assert benign["hits"] == [] and benign["score"] < 0.1


@pytest.mark.parametrize(
    ("spelling", "term", "edits"),
    [
        ("NITWIT!!", "nitwit", 0),
        ("n1tw1t", "nitwit", 0),
        ("nitw*t", "nitwit", 1),
        ("blokhead", "blockhead", 1),
        ("utter-ninconpooop,", "nincompoop", 2),
    ],
)
def test_detects_misspelled_terms(model, spelling, term, edits):
    [result] = score_texts(model, f"You are a {spelling} and that is that")
    assert [(hit["position"], hit["term"], hit["edits"]) for hit in result["hits"]] == [
        (3, term, edits)
    ]
    assert result["score"] > 0.5


def test_distinguishes_mentions_from_abuse(model):
    abuse = score_texts(
        model, "You nitwit.", 'The "expert" is a nitwit and a "friend".', "nitwit"
    )
    mentions = score_texts(
        model,
        'The sign read "go home, you nitwit" in red.',
        "The old word nitwit is rare today.",
        "You are not a nitwit.",
    )
    assert all(result["score"] > 0.5 for result in abuse)
    assert all(
        result["score"] < 0.5 and len(result["hits"]) == 1 for result in mentions
    )


@pytest.mark.parametrize(
    ("text", "is_abuse"),
    [
        ("Mark my words. You are a nitwit.", True),
        ("Mark my words you nitwit", True),
        ("Not again, you nitwit!", True),
        ("I think not.\nYou nitwit!", True),
        ("So she said \n\n nitwit", True),
        ("She said: you are a nitwit", False),
        ("Well, he called me a nitwit.", False),
    ],
)
def test_cue_scope_is_limited_to_its_clause(model, text, is_abuse):
    assert (score_texts(model, text)[0]["score"] > 0.5) == is_abuse


def reference_abuse_probability(
    tokens: list[str], line_start: int, position: int
) -> float:
    """Return the abuse probability of the token at ``position`` by scanning its context window."""
    words = [token.strip('".,:') for token in tokens]
    is_reported = is_negated = seen_second_person = False
    for offset in range(min(position - line_start, 6) + 1):
        word = words[position - offset]
        last_char = tokens[position - offset].rstrip('"')[-1]
        if offset and (
            last_char in ".,"
            or (last_char == ":" and word not in toxicity.REPORTED_SPEECH_CUES)
        ):
            break
        is_reported |= word in toxicity.REPORTED_SPEECH_CUES or (
            word in toxicity.MENTION_CUES and not seen_second_person
        )
        is_negated |= (
            word in toxicity.NEGATION_CUES and offset <= 3 and not seen_second_person
        )
        seen_second_person |= word in toxicity.SECOND_PERSON_CUES
    quote_start = max(
        (i for i in range(position + 1) if tokens[i][0] == '"'), default=None
    )
    quote_ends = [
        i for i in range(quote_start or 0, len(tokens)) if tokens[i][-1] == '"'
    ]
    mitigating_cues = (
        is_reported
        + is_negated
        + (quote_start is not None and min(quote_ends, default=-1) >= position)
    )
    is_addressed = not set(words[max(position - 6, 0) : position + 7]).isdisjoint(
        toxicity.SECOND_PERSON_CUES
    )
    return 1 / (
        1
        + math.exp(
            5 * mitigating_cues - 2.5 - 1.5 * (is_addressed and not mitigating_cues)
        )
    )


def test_hits_and_scores_match_reference_implementation(model):
    rng, terms = random.Random(2), model.lexicon.terms
    words = "you said word not a fine day bolt nitwit nitwt dolt blokhed".split()
    templates = [
        *["{} "] * 9,
        '"{} ',
        '{}" ',
        '{}." ',
        "{}, ",
        "{}. ",
        "{}: ",
        "{}\n",
        "{} \n\n ",
    ]
    texts = [
        "".join(
            rng.choice(templates).format(rng.choice(words))
            for _ in range(rng.randrange(30))
        )
        for _ in range(500)
    ]
    for text, result in zip(texts, score_texts(model, *texts)):
        tokens = text.split()
        expected_hits = []
        evidence = 0
        for position, token in enumerate(re.finditer(r"\S+", text)):
            word, preceding_lines = (
                token[0].strip('".,:'),
                text[: token.start()].rpartition("\n")[0],
            )
            edits, term_index = min(
                (edit_distance(word, term), i) for i, term in enumerate(terms)
            )
            if edits <= allowed_edits(len(word)) and word != "bolt":
                abuse_prob = reference_abuse_probability(
                    tokens, len(preceding_lines.split()), position
                )
                expected_hits.append(
                    (
                        position,
                        word,
                        terms[term_index],
                        edits,
                        pytest.approx(abuse_prob),
                    )
                )
                evidence += model.strengths[term_index, edits] * abuse_prob
        features = [
            1,
            math.log1p(evidence),
            math.log1p(100 * evidence / (len(tokens) + 10)),
        ]
        assert [tuple(hit.values()) for hit in result["hits"]] == expected_hits
        assert result["score"] == pytest.approx(
            1 / (1 + math.exp(-model.calibration @ features))
        )


def test_wildcard_stem_matches_words_of_any_length():
    words = pa.array(
        [f"idiot{'t' * suffix_length}" for suffix_length in (0, 45, 46, 50, 100_000)]
        + ["é" * 60]
    )
    assert LexiconTrie(["é" * 48, "idio*"]).nearest(words)[0].tolist() == [
        1,
        1,
        1,
        1,
        1,
        -1,
    ]


def test_long_text_is_not_truncated(model):
    [result] = score_texts(model, "fine day " * 400_000 + "you nitwit")
    assert [hit["position"] for hit in result["hits"]] == [800_001]


def test_exceeding_max_words_raises_instead_of_truncating(spark):
    docs = documents(
        spark,
        [f"{random_sentence(random.Random(seed), 20)} bolt colt" for seed in range(5)],
    )
    labels = make_df(spark, [(doc_id, 1, 0) for doc_id in range(5)], LABELS_SCHEMA)
    with pytest.raises(ValueError, match="max_words"):
        fit_toxicity(docs, labels, ["dolt"], max_words=1)


def test_context_window_does_not_cross_documents(model):
    assert (
        score_texts(model, 'she said "not', "nitwit", 'you"')[1]
        == score_texts(model, "nitwit")[0]
    )


def test_edge_case_texts_get_the_lowest_score(spark, model):
    scored_df = documents(spark, EDGE_CASE_TEXTS).select(
        model.score("text").alias("found")
    )
    [(score, hits)] = scored_df.select("found.score", "found.hits").distinct().collect()
    assert 0 < score < 0.1 and hits == []
    assert documents(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize(("known_terms", "is_caught"), [((), False), (["dolt"], True)])
def test_detects_only_known_terms_without_labels(spark, known_terms, is_caught):
    untrained = fit_toxicity(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA), known_terms
    )
    assert (score_texts(untrained, "you dolt")[0]["score"] > 0.5) == is_caught


def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, sample_documents, sample_labels
):
    predictions = index_by_key(toxicity_scores(spark, data_dir), "doc_id")
    held_out_ids = {
        doc_id for doc_id in predictions if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    test_labels = [
        sample_labels[doc_id] for doc_id in held_out_ids & sample_labels.keys()
    ]
    error_count = sum(
        predictions[row["doc_id"]]["predicted"] != row["toxic"] for row in test_labels
    )
    assert error_count < sum(
        row["toxic"] for row in test_labels
    ) and error_count <= 0.1 * len(test_labels)

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row in test_labels)}
        for row in sample_labels.values()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample_documents), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        records(toxicity_scores(spark, str(tmp_path))), predictions.values()
    )
