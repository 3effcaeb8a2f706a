"""Tests of the analyses against hand-computed results for small synthetic catalogs."""

from datetime import date, timedelta

import pytest

from cardloom.analyses import colors, creatures, set_norms, trends
from cardloom.analyses.design_shifts import design_shift_dates
from cardloom.analyses.popularity import popularity_correlations
from cardloom.analyses.readability import rules_readability_trend
from cardloom.audits import raw_data
from cardloom.changes.history import catalog_by_day
from cardloom.changes.impact import first_printing_restatement
from cardloom.streaming.queries import stream_release_matches
from tests.comparing import index_by_key, records
from tests.made_up import (
    START,
    append_source_files,
    card,
    catalog,
    creature,
    delete,
    face,
    raw_set,
    set_change,
    table,
    upsert,
)

SETS = [
    raw_set("OLD", "1994-01-01"),
    raw_set("MID", "1995-01-01"),
    raw_set("NEW", "2022-01-01"),
]
OLD, MID, NEW = ({"printings": [code]} for code in ("OLD", "MID", "NEW"))


def rows(df) -> set[tuple]:
    return {tuple(row.values()) for row in records(df)}


def test_complexity_trend_rounds_half_to_even(spark):
    cards = [
        card("a", text="one two", rulings=[{}], colors=["W", "U"], **OLD),
        card("b", face(text="one two", **OLD), face(text="three")),
        card("c", text="one two three", **NEW),
        card("undated", text="one two three four"),
    ]
    # The old era averages 2.5 words and a score of 7.5; the new era averages 3.5 for both.
    old_era = ("1993-1995", 2, 0.5, 8, 50, 50)
    trend_df = trends.design_complexity_trend(catalog(spark, cards, SETS))
    assert rows(trend_df) == {old_era, ("2021-Present", 4, 0.0, 4, 0, 0)}
    split_df = trends.design_complexity_trend(
        catalog(spark, cards, SETS), undated="Undated"
    )
    assert rows(split_df) == {
        old_era,
        ("2021-Present", 3, 0.0, 3, 0, 0),
        ("Undated", 4, 0.0, 4, 0, 0),
    }


def test_multicolored_creature_counts_in_each_color(spark):
    cards = [
        card("a", creature(1, 1, 3, colors=["W", "G"], **OLD)),
        card("b", creature(2, 2, 1, colors=["W"], **OLD)),
        card("c", creature(1, 0, 8, **OLD)),
        card("variable", creature(9, 9, 1, manaCost="{X}", colors=["R"], **OLD)),
    ]
    trend_df = creatures.creature_stat_efficiency_trend(catalog(spark, cards, SETS))
    assert rows(trend_df) == {("1993-1995", 1.6, 2.33, None, None, None, 0.67, 0.13)}


def test_top_twenty_mechanics_break_ties_alphabetically(spark):
    tied_mechanics = [f"K{i:02}" for i in range(21)]
    cards = [
        card("a", colors=["W"], keywords=["Soar", *reversed(tied_mechanics)]),
        card("b", colors=["W"]),
        card("c", colors=["W"]),
        card("d", colors=["U"], keywords=["Soar"]),
        card("two colors", colors=["B", "R"], keywords=["Soar", "K20"]),
    ]
    assert colors.mechanic_frequency_by_color(catalog(spark, cards)).collect() == [
        ("Soar", 33.3, 100.0, None, None, None, 2),
        *(
            (mechanic, 33.3, 0.0, None, None, None, 1)
            for mechanic in tied_mechanics[:19]
        ),
    ]


def test_expansion_profile_rounds_shares_half_up_and_percentages_half_to_even(spark):
    color_lists = [[], *[["W"]] * 3, *[["W", "U"]] * 4]
    cards = [
        card(
            str(i),
            colors=color_lists[i],
            types=["Creature" if i else "Land"],
            manaValue=float(i == 0),
            text="word" * (i % 2),
            printings=["OLD", "CORE"],
        )
        for i in range(8)
    ]
    sets = [*SETS, raw_set("CORE", set_type="core")]
    assert rows(
        set_norms.expansion_set_design_profile(catalog(spark, cards, sets))
    ) == {("Set OLD", 1994, 8, 0.13, 0, 0.88, 0.0, 0.0, 0.0, 0.0, 0.13, 12, 38, 50)}


def test_outliers_are_scored_against_all_sets_and_sorted_nulls_last(spark):
    all_types = ["Creature", "Artifact", "Enchantment", "Instant", "Sorcery", "Land"]
    cards = [
        card("a", printings=["A"], manaValue=0.5, colors=["W"]),
        card("b", printings=["B"], manaValue=2.0, colors=["W"]),
        card("c", printings=["C"], manaValue=3.0, text="word", types=all_types),
        card("p", printings=["P"], manaValue=1.0, colors=["W", "U"]),
    ]
    sets = [*map(raw_set, "ABC"), raw_set("P", set_type="promo")]
    # If one of four sets has a feature, its |z| is 1.5 and the others' 0.5; if two do, it is 0.866.
    assert set_norms.set_outliers(catalog(spark, cards, sets)).collect() == [
        ("Set C", 2000, "expansion", 4.96, 1.0, 1.5, 1.5, 0.955),
        ("Set B", 2000, "expansion", 1.62, 0.0, 0.5, 0.5, 0.622),
        ("Set A", 2000, "expansion", None, None, 0.5, 0.5, 0.622),
    ]


def test_early_rulings_are_limited_to_first_year(spark):
    rulings = [
        {"date": str(date(1994, 1, 1) + timedelta(days))} for days in (-1, 0, 365, 366)
    ]
    trend_df = trends.early_rulings_trend(
        catalog(spark, [card("a", rulings=rulings, **OLD)], SETS)
    )
    assert rows(trend_df) == {("1993-1995", 1, 4.0, 2.0)}


def test_mana_curve_excludes_lands(spark):
    cards = [
        card(key, manaValue=cost, **OLD)
        for key, cost in zip("abcd", (1.0, 3.0, 3.0, 3.0))
    ]
    cards.append(card("land", manaValue=0.0, types=["Land"], **OLD))
    assert rows(trends.mana_curve_by_era(catalog(spark, cards, SETS))) == {
        ("1993-1995", 1, 1, 0.25, 0.25),
        ("1993-1995", 3, 3, 0.75, 1.0),
    }


def test_design_shift_uses_earliest_change_point_on_ties(spark):
    cards = [
        card("a", **OLD),
        card("b", colors=["W", "U"], **MID),
        card("c", text="one two three", **NEW),
    ]
    shifts = {
        row[0]: row[1:]
        for row in design_shift_dates(catalog(spark, cards, SETS)).collect()
    }
    assert shifts["text_tokens"] == (date(2022, 1, 1), 2, 1, 0.0, 3.0, 1.0)
    assert shifts["multicolored"] == (date(1995, 1, 1), 1, 2, 0.0, 0.5, 0.25)
    assert shifts["multiface"] == (date(1995, 1, 1), 1, 2, 0.0, 0.0, None)
    assert design_shift_dates(catalog(spark, cards[:1], SETS)).collect() == []


def test_words_count_as_new_in_year_of_first_occurrence(spark):
    cards = [
        card("a", name="Owl", text="Owl flies. 2!\nDraw, draw? ", **OLD),
        card("blank", **MID),
        card("b", face(text="DRAW twice", **NEW), face(text="twice é")),
        card("c", text="flies", **NEW),
        card("undated", text="twice"),
    ]
    assert rows(rules_readability_trend(catalog(spark, cards, SETS))) == {
        (1994, 1, 3, 2, 1.5, 2, 2, 1),
        (1995, 1, 0, 0, None, 0, 0, 0),
        (2022, 2, 5, 3, 5 / 3, 4, 2, 1),
    }


def test_rank_correlation_assigns_average_rank_to_ties(spark):
    cards = [
        card(
            str(rank), edhrecRank=rank, text="word " * word_count, manaValue=cost, **OLD
        )
        for rank, word_count, cost in [
            (1, 9, 1.0),
            (20, 5, 0.5),
            (300, 5, 2.0),
            (4000, 1, 7.0),
        ]
    ]
    cards += [
        card("unranked", **OLD),
        card("alone", edhrecRank=5, manaValue=0.5, **NEW),
    ]
    actual = popularity_correlations(catalog(spark, cards, SETS)).collect()
    by_feature = {row[:2]: row[2:] for row in actual}
    assert len(by_feature) == 14
    assert by_feature["1993-1995", "text_tokens"] == (
        4,
        pytest.approx(-4.5 / (4.5 * 5) ** 0.5),
    )
    assert by_feature["1993-1995", "mana_value"] == (3, pytest.approx(1))
    assert by_feature["1993-1995", "color_count"] == (4, None)
    assert by_feature["2021-Present", "text_tokens"] == (1, None)
    assert by_feature["2021-Present", "mana_value"] == (0, None)


def test_set_coverage_excludes_filtered_out_cards(spark):
    cards = [
        card("a", printings=["A", "A"]),
        card("joke", printings=["A"], isFunny=True),
    ]
    sets = [raw_set("A", total_set_size=4), raw_set("B")]
    coverage_df = raw_data.set_coverage(catalog(spark, cards, sets))
    assert rows(coverage_df) == {("A", 4, 2, 1, 0.25), ("B", 0, 0, 0, None)}


def test_front_face_comparison_is_order_sensitive_and_null_safe(spark):
    front = face(keywords=["a", "b"])
    faces = [
        front,
        front | {"keywords": ["b", "a"]},
        face(keywords=[], isReserved=False),
    ]
    result_df = raw_data.front_face_consistency(
        table(spark, "raw_cards", [card("a", *faces)])
    )
    assert rows(result_df) == {("a", "keywords", 2, 1), ("a", "isReserved", 1, 2)}


def test_unknown_fields_count_once_per_record(spark):
    duplicate = upsert(1, "a", 0, [face(artist=None), face(artist={"inner": 1})])
    feed = [duplicate, duplicate, upsert(2, "a", 5, [face(artist="x", Name="y")])]
    later = START + timedelta(hours=5)
    result_df = raw_data.unknown_field_report(table(spark, "card_feed", feed))
    assert rows(result_df) == {
        ("artist", 2, 1, START, later),
        ("Name", 1, 1, later, later),
    }


def test_catalog_by_day_reports_end_of_day_state(spark):
    cards = [card("a", text="one"), card("b", text="one two three")]
    feed = [
        upsert(1, "a", 1, [face(text="word " * 9)]),
        upsert(2, "a", 23, [face(text="word " * 5)], late_hours=100),
        delete(3, "b", 24),
        upsert(4, "a", 72, [face(isFunny=True)]),
    ]
    daily_df = catalog_by_day(
        table(spark, "raw_cards", cards), table(spark, "card_feed", feed)
    )
    expected = [(5, 2, 4.0), (6, 1, 5.0), (8, 0, None)]
    assert rows(daily_df) == {
        (date(2026, 1, day), *metrics) for day, *metrics in expected
    }


def test_set_corrections_update_add_and_remove_first_printings(spark):
    cards = [
        card("a", printings=["MID", "OLD"]),
        card("b", printings=["LATE"]),
        card("c", **NEW),
    ]
    feed = [
        set_change(1, "OLD", 0, release_date="1999-01-01"),
        set_change(2, "LATE", 0, release_date="2003-01-01"),
        set_change(3, "NEW", 0, is_online_only=True),
    ]
    result_df = first_printing_restatement(
        catalog(spark, cards, SETS), table(spark, "set_feed", feed)
    )
    assert rows(result_df) == {
        ("a", "OLD", date(1994, 1, 1), "MID", date(1995, 1, 1), False),
        ("b", None, None, "LATE", date(2003, 1, 1), True),
        ("c", "NEW", date(2022, 1, 1), None, None, False),
    }


def test_stream_join_one_week_bounds_are_inclusive(spark, tmp_path):
    hours = (-168.001, -168, 0, 168, 168.001)
    feed = [
        upsert(feed_id, "a", hour, [face(**OLD)]) for feed_id, hour in enumerate(hours)
    ]
    data_dir = append_source_files(
        tmp_path, card_feed=feed, set_feed=[set_change(1, "OLD", 0)]
    )
    matches = index_by_key(
        stream_release_matches(spark, data_dir), "card_feed_id", "card_first"
    )
    assert matches == {1: True, 2: False, 3: False}


def test_constant_feature_has_null_correlation_regardless_of_partitioning(harsh_spark):
    sets = [raw_set(str(era), f"{1994 + 5 * era}-01-01") for era in range(7)]
    cards = [
        card(
            f"c{i}",
            edhrecRank=i * 37 % 1009,
            manaValue=float(i % 5),
            printings=[str(i % 7)],
        )
        for i in range(4001)
    ]
    actual = records(popularity_correlations(catalog(harsh_spark, cards, sets)))
    varying_features = [
        row["feature"] for row in actual if row["rank_correlation"] is not None
    ]
    assert len(actual) == 49 and varying_features == ["mana_value"] * 7
