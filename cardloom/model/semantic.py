"""The four semantic views: cards, creature faces, card mechanics and set profiles.

The logic is defined once in SQL and shared by the DataFrame transforms and the published views.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardloom.model.vocabulary import COLOR_FLAGS, COLORS, TYPE_FLAGS

# Weight of one published ruling in the complexity score, in tokens of rules text.
RULING_WEIGHT = 10

FIRST_PRINTING_YEAR = "bigint(year(first_printing_date))"


@dataclass(frozen=True)
class Projection:
    """A view's row-level logic: output columns, SQL for derived columns, and a filter."""

    columns: tuple[str, ...]
    derived: Mapping[str, str]
    condition: str = "true"

    def extend(self, df: DataFrame) -> DataFrame:
        """Apply the filter and add the derived columns."""
        derived_cols = {name: expr(sql) for name, sql in self.derived.items()}
        return df.where(self.condition).withColumns(derived_cols)

    def select(self, extended_df: DataFrame) -> DataFrame:
        """Select the view's columns from the output of ``extend``."""
        return extended_df.selectExpr(*self.columns)

    def sql(self, source_sql: str) -> str:
        """Build the view's SQL with ``source_sql`` as a subquery."""
        select_list = ", ".join(
            f"{self.derived.get(name, name)} AS {name}" for name in self.columns
        )
        return f"SELECT {select_list} FROM ({source_sql}) WHERE {self.condition}"


# Input: warehouse cards with type flags and first printing year.
CARD_DESIGN = Projection(
    columns=(
        "card_key",
        "card_id",
        "card_name",
        "first_printing_date",
        "first_printing_year",
        "mana_value",
        "color_identity",
        "color_count",
        "is_colorless",
        "is_mono",
        "is_multi",
        *COLOR_FLAGS,
        "face_count",
        "text_length",
        "text_tokens",
        "rulings_count",
        "printings_count",
        "design_complexity_score",
        *TYPE_FLAGS,
    ),
    derived={
        "card_id": "id",
        "card_name": "name",
        "design_complexity_score": f"text_tokens + {RULING_WEIGHT} * rulings_count",
    },
)

# Input: warehouse faces whose own type is creature, with the card's first printing year.
CREATURE_DESIGN = Projection(
    columns=(
        "card_key",
        "card_id",
        "face_index",
        "face_name",
        "first_printing_year",
        "mana_value",
        "power",
        "toughness",
        "pt_ratio",
        "stat_total",
        "stat_efficiency",
        "has_variable_mana_cost",
        "is_colorless",
        *COLOR_FLAGS,
    ),
    derived={
        "face_name": "name",
        "power": "power_num",
        "toughness": "toughness_num",
        "stat_total": "power_num + toughness_num",
        "stat_efficiency": "(power_num + toughness_num) / mana_value",
        "has_variable_mana_cost": "mana_cost_is_variable",
    },
    condition="power_num IS NOT NULL AND toughness_num IS NOT NULL AND mana_value > 0",
)

# Input: the card view, with one row per card and keyword.
COLOR_MECHANICS = Projection(
    columns=(
        "card_key",
        "card_id",
        "mechanic",
        "first_printing_year",
        "color_count",
        *COLOR_FLAGS,
        "color_category",
    ),
    derived={
        "mechanic": "keyword",
        "color_category": (
            "CASE color_count WHEN 0 THEN 'Colorless' WHEN 1 THEN 'Monocolored'"
            " ELSE 'Multicolored' END"
        ),
    },
)

# Each set metric is the mean of a card column over the set's printings.
SET_METRICS = {
    "avg_mana_value": "mana_value",
    "avg_color_count": "color_count",
    "avg_text_tokens": "text_tokens",
    "avg_rulings_count": "rulings_count",
    "avg_complexity_score": "design_complexity_score",
    "creature_type_share": "is_creature",
    "artifact_type_share": "is_artifact",
    "enchantment_type_share": "is_enchantment",
    "instant_type_share": "is_instant",
    "sorcery_type_share": "is_sorcery",
    "planeswalker_type_share": "is_planeswalker",
    "land_type_share": "is_land",
    **{f"{color}_color_share": f"is_{color}" for color in COLORS},
    "colorless_proportion": "is_colorless",
    "mono_card_proportion": "is_mono",
    "multi_card_proportion": "is_multi",
}


def _mean_sql(column: str) -> str:
    """Build SQL for a mean. Only mana value is nullable; the rest share one count to save work."""
    return (
        "avg(mana_value)"
        if column == "mana_value"
        else f"sum(double({column})) / count(*)"
    )


def _set_profile_sql(cards_relation: str, sets_relation: str) -> str:
    """Build the set profile query, pre-aggregating by set code so large sets join as one row."""
    means = ", ".join(
        f"{_mean_sql(column)} AS {name}" for name, column in SET_METRICS.items()
    )
    return f"""
        SELECT id AS set_id, name AS set_name, release_date,
            bigint(year(release_date)) AS release_year, type AS set_type,
            total_cards AS all_cards_in_set, per_code.* EXCEPT (code)
        FROM (
            SELECT code, count(*) AS paper_constructed_cards_in_set, {means}
            FROM {cards_relation} LATERAL VIEW explode(printings) AS code
            GROUP BY code
        ) AS per_code
        JOIN {sets_relation} ON id = code
    """


def set_design_profile(cards_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Aggregate design metrics per set. ``cards_df`` is the card view plus ``printings``."""
    return cards_df.sparkSession.sql(
        _set_profile_sql("{cards}", "{sets}"), cards=cards_df, sets=sets_df
    )


def view_definitions(namespace: str) -> dict[str, str]:
    """Return the SQL for each semantic view over the warehouse tables in ``namespace``."""
    has_type_sql = ", ".join(
        f"bool_or(lower(type) = '{card_type}') AS has_{card_type}"
        for card_type in TYPE_FLAGS.values()
    )
    type_flags_sql = ", ".join(
        f"has_{card_type} IS TRUE AS {flag}" for flag, card_type in TYPE_FLAGS.items()
    )
    cards_with_year_sql = f"(SELECT *, {FIRST_PRINTING_YEAR} AS first_printing_year FROM {namespace}.cards)"
    cards_with_types_sql = f"""
        SELECT cards.*, {type_flags_sql}
        FROM {cards_with_year_sql} AS cards
        LEFT JOIN (
            SELECT card_key, {has_type_sql} FROM {namespace}.types WHERE type_kind = 'type' GROUP BY card_key
        ) USING (card_key)
    """
    creature_faces_sql = f"""
        SELECT faces.*, first_printing_year
        FROM {namespace}.card_faces AS faces
        LEFT SEMI JOIN (
            SELECT * FROM {namespace}.types WHERE type_kind = 'type' AND lower(type) = 'creature'
        ) USING (card_key, face_index)
        JOIN {cards_with_year_sql} USING (card_key)
    """
    card_keywords_sql = f"SELECT * FROM {namespace}.keywords JOIN {cards_with_year_sql} USING (card_key)"
    printings_projection = Projection(
        (*CARD_DESIGN.columns, "printings"), CARD_DESIGN.derived
    )
    return {
        "v_card_design_features": CARD_DESIGN.sql(cards_with_types_sql),
        "v_creature_design_features": CREATURE_DESIGN.sql(creature_faces_sql),
        "v_color_mechanics": COLOR_MECHANICS.sql(card_keywords_sql),
        "v_set_design_profile": _set_profile_sql(
            f"({printings_projection.sql(cards_with_types_sql)})", f"{namespace}.sets"
        ),
    }
