"""Tests that the exploratory analyses detect patterns injected into a synthetic catalog."""

import random

import pytest

from cardloom.analyses.release_review import set_theme_or_drift
from cardloom.analyses.text_themes import rules_text_themes
from tests.comparing import index_by_key, records
from tests.made_up import card, catalog, raw_set


def test_detects_injected_themes_by_color_and_era(spark):
    phrases = {
        ("U", "NEW"): ["Scry", "Peek", "Ponder"],
        ("W", "OLD"): ["Mend", "Bless", "Shield"],
    }
    filler = [
        "Target land taps",
        "Each relic glows",
        "One ally waits",
        "Every foe blinks",
    ]
    rng, cards = random.Random(2), []
    for i in range(600):
        color = "WUR"[i % 3]
        code = ["OLD", "NEW"][i // 300]
        clauses = ["Soar", "Until dusk", *rng.sample(filler, 2)]
        if verbs := phrases.get((color, code)):
            clauses += ["Until dusk"] * 300 + rng.sample(verbs, 2)
        fields = {"keywords": ["Soar"], "printings": [code], "colors": [color]}
        cards.append(card(f"Owl {i}", text=".\n".join(clauses), **fields))
    cards += [
        card("Late", text="Mend.", printings=["NEW"], colors=["W"]),
        card("Blank"),
    ]
    sets = [raw_set("OLD", "1994-01-01"), raw_set("NEW", "2018-01-01")]
    themes_df = rules_text_themes(catalog(spark, cards, sets))
    actual = records(themes_df.orderBy("color", "release_period"))

    assert [
        (row["color"], row["release_period"], sorted(row["phrases"])) for row in actual
    ] == [
        ("Blue", "2016-2020", ["peek", "ponder", "scry"]),
        ("White", "1993-1995", ["bless", "mend", "shield"]),
        ("White", "2016-2020", ["bless", "mend", "shield"]),
    ]
    blue, old, new = actual
    assert (blue["faces"], blue["share"], blue["color_lift"]) == (
        100,
        1.0,
        pytest.approx(3.01),
    )
    assert old["share_change"] is None and new["share_change"] == pytest.approx(
        1 / 101 - 1
    )


def test_reports_small_themes_and_weakly_associated_phrases(spark):
    core = ["Scry", "Peek", "Ponder", "Muse", "Dream", "Gaze", "Recall"]
    filler = [
        "Target land taps",
        "Each relic glows",
        "One ally waits",
        "Every foe blinks",
    ]
    rng = random.Random(3)
    texts = [
        *[core] * 60,
        *[[*core, "Wander"]] * 40,
        *(["Wander", rng.choice(filler)] for _ in range(20)),
        *[["Mend", "Bless"]] * 12,
        *(rng.sample(filler, 3) for _ in range(1868)),
    ]
    cards = [card(f"Owl {i}", text=".\n".join(text)) for i, text in enumerate(texts)]
    actual = records(
        rules_text_themes(catalog(spark, cards, [raw_set("OLD", "1994-01-01")]))
    )
    shares = {frozenset(row["phrases"]): row["theme_share"] for row in actual}
    assert shares[frozenset(map(str.lower, [*core, "Wander"]))] == pytest.approx(0.06)
    assert shares[frozenset(["mend", "bless"])] == pytest.approx(0.006)


def test_set_is_excluded_from_its_own_peer_baseline(spark):
    mana_values = {"A": 2.0, "B": 3.0, "C": 3.0, "D": 4.0, "BIG": 8.0}
    types = ["Creature", "Artifact", "Enchantment", "Instant", "Sorcery", "Land"]

    def make_cards(code: str) -> list[dict]:
        rng = random.Random(code)
        return [
            card(
                f"{code}{i}",
                printings=[code],
                manaValue=mana_values[code],
                types=[rng.choice(types)],
                colors=rng.choice([[], ["W"], ["R", "G"]]),
                text="word " * rng.randint(1, 9),
            )
            for i in range(60)
        ]

    def classify_set(release_date: str | None) -> tuple:
        sets = [*map(raw_set, "ABCD"), raw_set("BIG", release_date)]
        cards = [row for code in mana_values for row in make_cards(code)]
        actual = index_by_key(
            set_theme_or_drift(catalog(spark, cards, sets)), "set_id"
        )["BIG"]
        return actual["verdict"], actual["reason"], actual["era_z_score"]

    assert classify_set("2000-01-01") == (
        "theme",
        "marked_broad_and_distinct",
        pytest.approx(37.5**0.5),
    )
    assert classify_set("2012-01-01") == ("inconclusive", "no_peers", None)
    assert classify_set(None) == ("inconclusive", "undated", None)


def test_classifies_sets_as_theme_drift_or_inconclusive(spark):
    rng = random.Random(4)
    types = ["Creature"] * 3 + ["Artifact", "Enchantment", "Instant", "Sorcery", "Land"]

    def make_cards(code: str, count: int = 60, **fields) -> list[dict]:
        defaults = (
            {
                "types": [rng.choice(types)],
                "colors": rng.choice([[], ["W"], ["U"], ["B"], ["R", "G"]]),
                "manaValue": float(rng.randint(1, 5)),
                "text": "word " * rng.randint(10, 30),
            }
            for _ in range(count)
        )
        return [
            card(f"{rng.random()}", printings=[code], **base | fields)
            for base in defaults
        ]

    baseline = [f"S{i}" for i in range(40)]
    recent = ["L1", "L2", "L3"]
    cards = [
        *(row for code in baseline for row in make_cards(code)),
        *(
            row
            for code in recent
            for row in make_cards(code, manaValue=8.0) + make_cards(code, 5)
        ),
        *make_cards("METAL", types=["Artifact"]),
        *make_cards("WORDY"),
        *make_cards("WORDY", 1, text="word " * 9000),
        *make_cards("TINY", 2, types=["Land"]),
    ]
    sets = [raw_set(code) for code in (*baseline, "METAL", "WORDY", "TINY")]
    sets += [raw_set(code, "2024-01-01") for code in recent]
    by_set = index_by_key(set_theme_or_drift(catalog(spark, cards, sets)), "set_id")

    def get_verdict(code: str) -> tuple:
        return (
            by_set[code]["leading_metric"],
            by_set[code]["verdict"],
            by_set[code]["reason"],
        )

    assert get_verdict("METAL") == (
        "artifact_type_share",
        "theme",
        "marked_broad_and_distinct",
    )
    assert get_verdict("WORDY") == (
        "avg_complexity_score",
        "drift",
        "carried_by_few_cards",
    )
    assert get_verdict("L1") == ("avg_mana_value", "drift", "follows_its_era")
    assert get_verdict("TINY")[1:] == ("inconclusive", "too_few_cards")
    assert not any(
        by_set[code]["verdict"] == "theme" for code in baseline if code in by_set
    )
