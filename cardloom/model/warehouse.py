"""Derive warehouse features for staged faces and cards.

Card-level rollups of faces, types and keywords are computed either by aggregating the persisted
staging tables or directly from the nested cards, which avoids a shuffle. All other logic is shared.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullifzero,
)

from cardloom.functions.nested import (
    flatten_arrays,
    any_child_in,
    array_count,
    count_map_values,
    distinct_tags,
    count_true_flags,
    map_key_flags,
    multi_hot,
)
from cardloom.functions.numbers import parse_numeric, safe_ratio
from cardloom.functions.text import contains_pattern, token_count
from cardloom.model.specs import CORE_CARDS, FIRST_PRINTING_COLUMNS, key_order
from cardloom.model.staging import (
    card_keywords,
    face_count,
    front,
    stage_cards,
    stage_faces,
    stage_keywords,
    stage_types,
)
from cardloom.model.vocabulary import (
    COLOR_FLAGS,
    FORMAT_FLAGS,
    PLAYABLE_STATUSES,
    TYPE_LISTS,
)
from cardloom.operators.joins import (
    earliest_id,
    with_earliest_related,
    explode_join,
    join_and_sort,
)
from cardloom.operators.ranges import IdRanges, ChildRollup

# Warehouse tables that are deduplicated copies of their staging tables.
TAG_TABLES = ("keywords", "types")

# Mana cost symbols that represent an amount chosen during play.
_VARIABLE_COST = "[*XYZxyz]"


@cache
def _face_feature_columns() -> dict[str, Column]:
    numeric_stats = {
        stat: parse_numeric(col(stat))
        for stat in ("power", "toughness", "loyalty", "defense")
    }
    return {
        **{f"{stat}_num": value for stat, value in numeric_stats.items()},
        "pt_ratio": safe_ratio(numeric_stats["power"], numeric_stats["toughness"]),
        **{
            f"{stat}_is_variable": col(stat).isNotNull() & numeric_stats[stat].isNull()
            for stat in ("power", "toughness", "loyalty")
        },
        "mana_cost_is_variable": contains_pattern(col("mana_cost"), _VARIABLE_COST),
        "is_colorless": array_count(col("colors")) == 0,
        **multi_hot(col("colors"), COLOR_FLAGS),
    }


@cache
def _card_feature_columns() -> dict[str, Column]:
    """Return feature expressions for staged cards with rollup columns and ``ruling_dates``."""
    color_count = count_true_flags(map(col, COLOR_FLAGS))
    return {
        "color_count": color_count,
        "is_colorless": color_count == 0,
        "is_mono": color_count == 1,
        "is_multi": color_count > 1,
        "legalities_count": count_map_values(col("legalities"), PLAYABLE_STATUSES),
        # Count the dates to avoid reading the long ruling text.
        "rulings_count": array_count(col("ruling_dates")),
        "printings_count": array_count(col("printings")),
        **map_key_flags(col("legalities"), FORMAT_FLAGS, PLAYABLE_STATUSES),
    }


@cache
def _face_rollup_inputs() -> dict[str, Column]:
    """Return expressions that extract the card feature inputs from ``faces``.

    These are projected first because passing ``faces`` downstream would read every nested field.
    """
    type_arrays = {
        field: flatten_arrays(col(f"faces.{field}")) for field in TYPE_LISTS.values()
    }
    return {
        "face_count": face_count(),
        "text_length": length(concat_ws("", "faces.text")).cast("bigint"),
        "text_tokens": token_count(concat_ws(" ", "faces.text")),
        **{
            field: distinct_tags(type_array)
            for field, type_array in type_arrays.items()
        },
        "keywords": card_keywords(),
        "face_colors": flatten_arrays(col("faces.colors")),
        "ruling_dates": front("rulings.date"),
    }


@cache
def _array_rollups() -> dict[str, Column]:
    """Return card-level rollups of the arrays from ``_face_rollup_inputs``."""
    all_types = concat(*TYPE_LISTS.values())
    return {
        "type_count": nullifzero(array_count(array_distinct(all_types))),
        "keyword_count": array_count(col("keywords")),
        "is_legendary": any_child_in(all_types, ["legendary"]),
        **multi_hot(col("face_colors"), COLOR_FLAGS),
    }


def _child_rollups(staging: Mapping[str, DataFrame]) -> list[ChildRollup]:
    """Define one card-level rollup for each of the faces, types and keywords tables."""
    key_cols = (col("card_id").alias("id"), "card_key")
    one = lit(1).cast("bigint")
    faces_df = build_core_faces(staging["faces"]).select(
        *key_cols,
        one.alias("face_count"),
        length("text").alias("text_length"),
        token_count(col("text")).alias("text_tokens"),
        *COLOR_FLAGS,
    )
    types_df = staging["types"].select(
        *key_cols,
        col("type").alias("type_count"),
        (lower("type") == "legendary").alias("is_legendary"),
    )
    sum_aggs = dict.fromkeys(("face_count", "text_length", "text_tokens"), "sum")
    keywords_df = staging["keywords"].select(*key_cols, one.alias("keyword_count"))
    return [
        ChildRollup(faces_df, sum_aggs | dict.fromkeys(COLOR_FLAGS, "any")),
        ChildRollup(types_df, {"type_count": "count_distinct", "is_legendary": "any"}),
        ChildRollup(keywords_df, {"keyword_count": "sum"}),
    ]


def _first_printing_rollup(
    card_printings_df: DataFrame, sets_df: DataFrame
) -> ChildRollup:
    """Define the ``with_first_printing`` columns as a rollup of printings with a release date."""
    set_dates_df = sets_df.selectExpr(
        "id AS first_printing_set", "release_date AS first_printing_date"
    )
    dated_sets_df = set_dates_df.where(col("first_printing_date").isNotNull())
    printings_df = explode_join(
        card_printings_df,
        ["card_key"],
        "printings",
        dated_sets_df,
        on="first_printing_set",
    )
    sort_cols = ("first_printing_date", "position")
    return ChildRollup(
        printings_df, dict.fromkeys(FIRST_PRINTING_COLUMNS, "first"), sort_cols
    )


def build_core_faces(staged_faces_df: DataFrame) -> DataFrame:
    """Add numeric stats, flags for variable stats and costs, and color flags to staged faces."""
    return staged_faces_df.withColumns(_face_feature_columns())


def with_first_printing(
    df: DataFrame, sets_df: DataFrame, key_cols: Sequence[str] = ("card_key",)
) -> DataFrame:
    """Add ``first_printing_set`` and ``first_printing_date`` based on the ``printings`` column.

    ``sets_df`` must have one row per staged set. Unmatched set codes and sets without a release
    date are ignored.
    """
    set_dates_df = sets_df.selectExpr(
        "id AS first_printing_set", "release_date AS first_printing_date"
    )
    return with_earliest_related(
        df,
        key_cols,
        "printings",
        set_dates_df,
        on="first_printing_set",
        date="first_printing_date",
    )


def mark_first_printings(printings_df: DataFrame) -> DataFrame:
    """Add ``is_first_printing`` to exploded printings, using one window partition per card."""
    first_set_id = earliest_id("set_id", "release_date", "printing_index")
    is_first = col("set_id").eqNullSafe(
        first_set_id.over(Window.partitionBy("card_key"))
    )
    return printings_df.withColumn("is_first_printing", is_first)


def enrich_cards(cards_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive tag arrays and all warehouse columns except the first printing from nested cards."""
    return (
        stage_cards(
            cards_df.withColumns(_face_rollup_inputs()),
            carry=[*_face_rollup_inputs(), *carry],
        )
        .withColumns(_array_rollups())
        .withColumns(_card_feature_columns())
    )


def core_cards(cards_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Build the warehouse cards table from in-scope nested cards.

    First printings are computed from keys and printings only, so the wide rows are joined once.
    """
    base_cols = [
        name for name in CORE_CARDS.columns if name not in FIRST_PRINTING_COLUMNS
    ]
    card_printings_df = cards_df.select(
        "card_key", front("printings").alias("printings")
    )
    first_printings_df = with_first_printing(card_printings_df, sets_df).drop(
        "printings"
    )
    return (
        enrich_cards(cards_df)
        .selectExpr(*base_cols)
        .join(first_printings_df, "card_key")
    )


def card_ranges(staging: Mapping[str, DataFrame]) -> IdRanges | None:
    """Return the card id ranges for sorting tables derived from staging, if available."""
    return IdRanges.of(staging["cards"].select("id"))


def tables_from_staging(staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five warehouse tables from the five staging tables.

    The wide card rows are shuffled once and returned in key order. When ``card_ranges`` is
    available, child rows are co-partitioned with them. Otherwise, the narrow rollups are all
    grouped by ``card_key``, so they join without an extra shuffle. The ``TAG_TABLES`` may still
    contain duplicates, which are removed later in the shuffle that sorts them.
    """
    sets_df = staging["sets"].distinct()
    sort_cols = key_order(CORE_CARDS)
    staged_df = staging["cards"].where(col("card_key").isNotNull())
    card_printings_df = staged_df.select("card_key", "id", "printings")
    rollups = _child_rollups(staging)
    if ranges := card_ranges(staging):
        joined_df = ranges.join(
            staged_df,
            [_first_printing_rollup(card_printings_df, sets_df), *rollups],
            sort_cols,
        )
    else:
        rollups_df = reduce(
            lambda acc, rollup: acc.join(
                rollup.grouped(["card_key"]), "card_key", "left"
            ),
            rollups,
            with_first_printing(card_printings_df, sets_df).drop("printings"),
        )
        joined_df = join_and_sort(staged_df, rollups_df, sort_cols)
    defaults = {
        "keyword_count": 0,
        "is_legendary": False,
        **dict.fromkeys(COLOR_FLAGS, False),
    }
    cards_df = (
        joined_df.fillna(defaults)
        .withColumn("ruling_dates", col("rulings.date"))
        .withColumns(_card_feature_columns())
        .drop("ruling_dates")
    )
    return {
        "cards": _reorder_columns(cards_df),
        "card_faces": build_core_faces(staging["faces"]),
        **{name: staging[name] for name in TAG_TABLES},
        "sets": sets_df,
    }


def build_tables_from_nested(
    cards_df: DataFrame, sets_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the warehouse tables directly from in-scope nested cards and distinct staged sets."""
    return {
        "cards": core_cards(cards_df, sets_df),
        "card_faces": build_core_faces(stage_faces(cards_df)),
        "keywords": stage_keywords(cards_df),
        "types": stage_types(cards_df),
        "sets": sets_df,
    }


def _reorder_columns(cards_df: DataFrame) -> DataFrame:
    """Reorder columns to match the spec, leaving missing ones for schema validation to report."""
    spec_cols = [name for name in CORE_CARDS.columns if name in cards_df.columns]
    return cards_df.selectExpr(
        *spec_cols, *(name for name in cards_df.columns if name not in spec_cols)
    )
