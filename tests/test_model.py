"""Test the business rules of the card model and standard analyses on small synthetic inputs."""

from dataclasses import replace

from cardloom.analyses import colors, set_norms, trends
from cardloom.audits.queries import check_schema
from cardloom.model.scope import PAPER_CONSTRUCTED, card_verdict, filter_cards
from cardloom.model.specs import STAGING
from cardloom.model.staging import build_staging_tables
from cardloom.operators.quality import check_unique
from tests.comparing import index_by_key, records
from tests.made_up import card, catalog, creature, face, raw_set, table


def test_card_verdict_is_first_matching_exclusion_reason(spark):
    cards = {
        "funny": [card("funny back", face(layout="token"), face(isFunny=True))],
        "nonstandard_layout": [card("token", layout="Token", types=["Plane"])],
        "nonstandard_type": [
            card("dungeon", subtypes=[None, "DUNGEON"], legalities=None)
        ],
        "not_paper_playable": [
            card("status case", legalities={"modern": "legal"}, printings=["UNH"]),
            card("no faces") | {"faces": None},
            card("null face", None),
        ],
        "from_unset": [card("one joke", printings=["UNH"])],
        "kept": [
            card("two jokes", printings=["UNH", "UST"]),
            card("format case", legalities={"MODERN": "Restricted"}),
            card("untrimmed", layout="token ", types=["Dungeon"]),
        ],
    }
    df = table(spark, "raw_cards", [row for group in cards.values() for row in group])
    verdicts = index_by_key(
        df.withColumn("verdict", card_verdict()), "card_key", "verdict"
    )
    assert verdicts == {
        row["card_key"]: name for name, group in cards.items() for row in group
    }


def test_scope_rules_are_configurable(spark):
    df = table(
        spark, "raw_cards", [card("a"), card("b", legalities={"online": "Legal"})]
    )
    online_rules = replace(PAPER_CONSTRUCTED, formats=("Online",))
    assert list(index_by_key(filter_cards(df, online_rules), "card_key")) == ["b"]


def test_cards_with_duplicate_ids_are_reported_and_not_merged(spark):
    model = catalog(spark, [card("A B", text="one"), card("A-B", text="one two")])
    assert index_by_key(model.designs, "card_key", "text_tokens") == {
        "A B": 1,
        "A-B": 2,
    }
    duplicates_df = check_unique(
        build_staging_tables(model.kept_cards, model.kept_sets), STAGING
    )
    assert index_by_key(duplicates_df, "table_name", "key_text") == {
        "cards": "a-b",
        "faces": "a-b|0",
    }


def test_face_falls_back_to_card_values_and_invalid_numbers_become_null(spark):
    faces = [
        creature(2, 0, 4, name="Card", faceName="", faceManaValue=0.0),
        creature("1d", "1.5", 4, faceName="Back", faceManaValue=0.5),
    ]
    front, back = records(catalog(spark, [card("a", *faces)]).faces)
    assert (front["name"], front["mana_value"], front["pt_ratio"]) == ("Card", 4, None)
    assert (back["name"], back["mana_value"], back["toughness_num"]) == (
        "Back",
        None,
        1.5,
    )
    assert (front["power_is_variable"], back["power_is_variable"]) == (False, True)


def test_features_use_all_faces_but_keywords_use_front_face_only(spark):
    front = face(colors=["W"], text="a b", keywords=["Soar", "Soar"], rulings=[None])
    back = face(
        colors=["U"], text="c", keywords=["Dig"], subtypes=["legendary"], types=["LAND"]
    )
    [row] = records(catalog(spark, [card("a", front, back)]).designs)
    assert (row["color_count"], row["design_complexity_score"]) == (2, 13)
    assert row["keywords"] == ["Soar"]
    assert row["is_multi"] and row["is_legendary"] and row["is_land"]


def test_first_printing_is_earliest_in_scope_set_with_ties_broken_by_list_order(spark):
    sets = [
        *[raw_set("A"), raw_set("B")] * 2,
        raw_set("TOK", "1990-01-01", set_type="token"),
        raw_set("TBA", "TBA"),
    ]
    cards = [card("tie", printings=["TOK", None, "TBA", "?", "B", "A"]), card("none")]
    actual = index_by_key(
        catalog(spark, cards, sets).cards, "card_key", "first_printing_set"
    )
    assert actual == {"tie": "B", "none": None}


def test_permanent_category_takes_precedence_and_other_types_are_grouped_as_null(spark):
    cards = [
        card("both", face(types=["Creature"]), face(types=["Sorcery"])),
        card("battle", types=["Battle"], keywords=["Soar"]),
    ]
    trend_df = trends.keyword_density_trend(catalog(spark, cards))
    percentages = index_by_key(
        trend_df, "card_type_category", "percent_cards_with_keyword_mechanics"
    )
    assert percentages == {"Permanent": 0, None: 100}


def test_concentration_requires_fifty_cards_and_subtracts_rounded_shares(spark):
    colors_by_keyword = {
        "Gap": "R" * 40 + "G" * 20,
        "Tie": "W" * 25 + "R" * 25,
        "Few": "U" * 49,
    }
    cards = [
        card(f"{keyword}{i}", keywords=[keyword], colors=[color])
        for keyword, color_codes in colors_by_keyword.items()
        for i, color in enumerate(color_codes)
    ]
    rows = records(colors.mechanic_color_concentration(catalog(spark, cards)))
    actual = {
        row["mechanic"]: (row["dominant_color"], row["concentration_gap"])
        for row in rows
    }
    assert actual == {"Gap": ("Red", 0.334), "Tie": ("Red", 0.0)}


def test_zero_variance_metric_yields_null_component_and_score(harsh_spark):
    codes = [f"S{i}" for i in range(9)]
    cards = [
        card(
            f"{code}-{i}",
            printings=[code],
            manaValue=float(i == 0),
            text="a " * num_tokens,
        )
        for num_tokens, code in enumerate(codes)
        for i in range(10)
    ]
    model = catalog(harsh_spark, cards, [raw_set(code) for code in codes])
    assert (
        index_by_key(set_norms.set_metric_baseline(model), "metric", "std_dev")[
            "avg_mana_value"
        ]
        == 0
    )
    for row in records(set_norms.set_deviation_scores(model)):
        assert row[set_norms.SCORE_COLUMN] is row["mana_cost_z_score"] is None
        assert row["complexity_z_score"] is not None


def test_schema_check_reports_all_violations(spark, messy_dir):
    assert {tuple(row) for row in check_schema(spark, messy_dir).collect()} == {
        ("raw_sets", "release_date", "wrong_type", "date", "string"),
        ("raw_sets", "feed_id", "missing_column", "bigint", None),
        ("set_feed", "release_date", "wrong_type", "date", "string"),
        ("set_feed", "total_set_size", "wrong_type", "bigint", "string"),
        ("set_history", None, "missing_table", None, None),
    }
