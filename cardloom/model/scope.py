"""Scope filters that select the cards and sets used in paper constructed formats.

Joke cards, game accessories and digital-only products are excluded because they follow different
design rules and would distort the trends.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from cardloom.functions.nested import (
    any_child_flag,
    any_child_in,
    any_child_overlaps,
    any_map_entry,
    is_true,
    sole_member_in,
)
from cardloom.model.vocabulary import PLAYABLE_STATUSES
from cardloom.operators.rules import KEPT, first_match


@dataclass(frozen=True)
class ScopeRules:
    """Configuration for the scope filters. Only set codes are case-sensitive."""

    # Paper formats; a card must be playable in at least one.
    formats: tuple[str, ...] = (
        "commander",
        "legacy",
        "modern",
        "oathbreaker",
        "oldschool",
        "pauper",
        "penny",
        "pioneer",
        "premodern",
        "standard",
        "vintage",
    )
    # Excluded layouts, supertypes, types and subtypes, which identify non-deck cards.
    layouts: tuple[str, ...] = (
        "augment",
        "emblem",
        "host",
        "planar",
        "reversible_card",
        "scheme",
        "token",
        "vanguard",
    )
    supertypes: tuple[str, ...] = ("host",)
    types: tuple[str, ...] = (
        "conspiracy",
        "eaturecray",
        "ever",
        "phenome-nom",
        "phenomenon",
        "plane",
        "scariest",
        "scheme",
        "see",
        "stickers",
        "universewalker",
        "you'll",
    )
    subtypes: tuple[str, ...] = ("attraction", "contraption", "dungeon")
    # Codes of joke sets.
    joke_sets: tuple[str, ...] = (
        "PUNH",
        "PUNK",
        "PUST",
        "SUNF",
        "UGL",
        "ULST",
        "UND",
        "UNF",
        "UNH",
        "UNK",
        "UST",
    )
    # Manually excluded set codes, and set types that contain no playable cards.
    excluded_sets: tuple[str, ...] = ("PMEI",)
    set_types: tuple[str, ...] = ("memorabilia", "minigame", "token")


PAPER_CONSTRUCTED = ScopeRules()


@cache
def card_exclusions(rules: ScopeRules) -> dict[str, Column]:
    """Map each card exclusion reason to a predicate on ``faces``, in order of precedence."""
    return {
        "funny": any_child_flag(col("faces.isFunny")),
        "nonstandard_layout": any_child_in(col("faces.layout"), rules.layouts),
        "nonstandard_type": (
            any_child_overlaps(col("faces.supertypes"), rules.supertypes)
            | any_child_overlaps(col("faces.types"), rules.types)
            | any_child_overlaps(col("faces.subtypes"), rules.subtypes)
        ),
        "not_paper_playable": ~any_map_entry(
            col("faces.legalities"), rules.formats, PLAYABLE_STATUSES
        ),
        "from_unset": sole_member_in(col("faces.printings"), rules.joke_sets),
    }


@cache
def set_exclusions(rules: ScopeRules) -> dict[str, Column]:
    """Map each exclusion reason for raw set records to its predicate, in order of precedence."""
    return {
        "manually_excluded": is_true(col("code").isin(*rules.excluded_sets)),
        "not_paper_playable": is_true(
            col("is_online_only")
            | lower("set_type").isin([set_type.lower() for set_type in rules.set_types])
            | col("code").isin(*rules.joke_sets)
        ),
    }


@cache
def card_verdict(rules: ScopeRules = PAPER_CONSTRUCTED) -> Column:
    """Return a card's first matching exclusion reason, or ``kept``."""
    return first_match(card_exclusions(rules))


@cache
def set_verdict(rules: ScopeRules = PAPER_CONSTRUCTED) -> Column:
    """Return a raw set record's first matching exclusion reason, or ``kept``."""
    return first_match(set_exclusions(rules))


def filter_cards(
    cards_df: DataFrame, rules: ScopeRules = PAPER_CONSTRUCTED
) -> DataFrame:
    """Return ``card_key`` and all ``faces`` for each in-scope card."""
    return cards_df.where(card_verdict(rules) == KEPT).select("card_key", "faces")


def filter_sets(sets_df: DataFrame, rules: ScopeRules = PAPER_CONSTRUCTED) -> DataFrame:
    """Return the in-scope raw set records without deduplicating them."""
    return sets_df.where(set_verdict(rules) == KEPT)
