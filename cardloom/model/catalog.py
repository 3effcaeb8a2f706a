"""The catalog interface used by analyses, backed by source tables or a published warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache, cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lower,
    transform,
    when,
)

from cardloom.functions.nested import any_child_in, array_count, multi_hot
from cardloom.model.scope import (
    PAPER_CONSTRUCTED,
    ScopeRules,
    filter_cards,
    filter_sets,
)
from cardloom.model.semantic import (
    CARD_DESIGN,
    COLOR_MECHANICS,
    CREATURE_DESIGN,
    FIRST_PRINTING_YEAR,
    set_design_profile,
)
from cardloom.model.staging import (
    card_keywords,
    face_count,
    front,
    stage_faces,
    stage_sets,
)
from cardloom.model.vocabulary import TYPE_FLAGS, TYPE_LISTS
from cardloom.model.warehouse import build_core_faces, enrich_cards, with_first_printing
from cardloom.operators.joins import explode_join
from cardloom.sources.tables import read_table


class Catalog(ABC):
    """Lazy DataFrames of in-scope cards and sets. Spark prunes what an analysis does not use."""

    @property
    @abstractmethod
    def sets(self) -> DataFrame:
        """One row per in-scope set, as in the warehouse."""

    @property
    @abstractmethod
    def designs(self) -> DataFrame:
        """One row per card, with all attributes that do not require a join to sets.

        This is the card view without the first printing, plus ``legalities``, ``keyword_count``,
        ``edh_rec_rank`` and the arrays ``printings``, ``ruling_dates``, ``keywords``, ``types``,
        ``supertypes`` and ``subtypes``.
        """

    @property
    @abstractmethod
    def cards(self) -> DataFrame:
        """``designs`` with the set, date and year of each card's first printing."""

    @property
    @abstractmethod
    def faces(self) -> DataFrame:
        """Warehouse faces with their card's ``printings``, ``face_count`` and ``keywords``."""

    @property
    @abstractmethod
    def creatures(self) -> DataFrame:
        """The creature view, plus the card's ``keyword_count``."""

    @property
    @abstractmethod
    def mechanics(self) -> DataFrame:
        """The card mechanics view."""

    @property
    @abstractmethod
    def set_profiles(self) -> DataFrame:
        """The set design profile view."""

    def printings(self, cards: DataFrame | None = None) -> DataFrame:
        """Return one row per card printing in an in-scope set, with the set's attributes.

        Pass a subset of ``designs`` as ``cards`` to restrict the result to those cards.
        """
        sets = self.sets.selectExpr(
            "id AS set_id", "name AS set_name", "type AS set_type", "release_date"
        )
        card_printings = (self.designs if cards is None else cards).select(
            "card_key", "printings"
        )
        return explode_join(
            card_printings, ["card_key"], "printings", sets, "set_id"
        ).selectExpr("card_key", "bigint(position) AS printing_index", *sets.columns)

    def of_kept_sets(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``set_id`` is in scope. Expects only a few rows per set code."""
        return df.join(self.sets.selectExpr("id AS set_id"), "set_id", "left_semi")


def explode_set_ids() -> Column:
    """Explode a card's ``printings`` to one row per distinct set code, aliased as ``set_id``."""
    return explode(array_distinct("printings")).alias("set_id")


@cache
def _type_flags() -> dict[str, Column]:
    return multi_hot(col("card_types"), TYPE_FLAGS)


def card_designs(cards: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute the ``Catalog.designs`` rows from nested cards without a shuffle."""
    enriched = enrich_cards(cards, carry).withColumn(
        "card_types", transform("types", lower)
    )
    return CARD_DESIGN.extend(enriched.withColumns(_type_flags()))


class SourceCatalog(Catalog):
    """A catalog computed from raw cards and sets in a single scan, without persisting anything."""

    def __init__(
        self,
        raw_cards: DataFrame,
        raw_sets: DataFrame,
        rules: ScopeRules = PAPER_CONSTRUCTED,
    ):
        self.raw_cards = raw_cards
        self.raw_sets = raw_sets
        self.rules = rules

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a catalog from the source tables in ``data_dir``."""
        return cls(
            *(read_table(spark, data_dir, name) for name in ("raw_cards", "raw_sets"))
        )

    @cached_property
    def kept_cards(self) -> DataFrame:
        """The nested cards in scope."""
        return filter_cards(self.raw_cards, self.rules)

    @cached_property
    def kept_sets(self) -> DataFrame:
        """The raw set records in scope."""
        return filter_sets(self.raw_sets, self.rules)

    @cached_property
    def sets(self) -> DataFrame:
        # Records sharing a set code are duplicates; unlike distinct(), this allows column pruning.
        return stage_sets(self.kept_sets).dropDuplicates(["id"])

    @cached_property
    def designs(self) -> DataFrame:
        return card_designs(self.kept_cards)

    @cached_property
    def cards(self) -> DataFrame:
        return self._dated(self.designs, ["card_key"])

    @cached_property
    def faces(self) -> DataFrame:
        card_columns = {
            "printings": front("printings"),
            "types_by_face": col("faces.types"),
            "face_count": face_count(),
            "keywords": card_keywords(),
            "keyword_count": array_count(card_keywords()),
        }
        return build_core_faces(
            stage_faces(
                self.kept_cards.withColumns(card_columns), carry=list(card_columns)
            )
        )

    @cached_property
    def creatures(self) -> DataFrame:
        is_creature = any_child_in(expr("types_by_face[int(face_index)]"), ["creature"])
        faces = CREATURE_DESIGN.extend(self.faces.where(is_creature))
        return self._dated(faces, ["card_key", "face_index"])

    @cached_property
    def mechanics(self) -> DataFrame:
        keyword_cards = self._dated(
            self.designs.where("keyword_count > 0"), ["card_key"]
        )
        return COLOR_MECHANICS.extend(
            keyword_cards.withColumn("keyword", explode("keywords"))
        )

    @cached_property
    def set_profiles(self) -> DataFrame:
        return set_design_profile(self.designs, self.sets)

    def _dated(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        enriched = with_first_printing(df, self.sets, key_columns)
        return enriched.withColumn("first_printing_year", expr(FIRST_PRINTING_YEAR))


class PublishedCatalog(Catalog):
    """A catalog backed by the published views of a warehouse.

    Columns not in a view come from left joins to DataFrames grouped by ``card_key``. The
    optimizer eliminates any such join whose columns are unused.
    """

    def __init__(
        self, spark: SparkSession, core: str = "core", analytics: str = "analytics"
    ):
        self._spark = spark
        self._core = core
        self._analytics = analytics

    @cached_property
    def sets(self) -> DataFrame:
        return self._table("sets")

    @property
    def designs(self) -> DataFrame:
        return self.cards

    @cached_property
    def cards(self) -> DataFrame:
        type_lists = (
            collect_set(when(col("type_kind") == kind, col("type"))).alias(field)
            for kind, field in TYPE_LISTS.items()
        )
        card_attributes = self._of_card(
            "first_printing_set",
            "printings",
            "legalities",
            "keyword_count",
            "edh_rec_rank",
            "rulings.date AS ruling_dates",
        )
        return (
            self._with_keywords(self._view("v_card_design_features"))
            .join(card_attributes, "card_key", "left")
            .join(
                self._table("types").groupBy("card_key").agg(*type_lists),
                "card_key",
                "left",
            )
            .withColumns(
                {field: coalesce(field, array()) for field in TYPE_LISTS.values()}
            )
        )

    @cached_property
    def faces(self) -> DataFrame:
        faces = self._with_keywords(self._table("card_faces"))
        return faces.join(self._of_card("printings", "face_count"), "card_key", "left")

    @cached_property
    def creatures(self) -> DataFrame:
        creatures = self._view("v_creature_design_features")
        return creatures.join(self._of_card("keyword_count"), "card_key", "left")

    @cached_property
    def mechanics(self) -> DataFrame:
        return self._view("v_color_mechanics")

    @cached_property
    def set_profiles(self) -> DataFrame:
        return self._view("v_set_design_profile")

    def _table(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._core}.{name}")

    def _view(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._analytics}.{name}")

    def _of_card(self, *columns: str) -> DataFrame:
        return (
            self._table("cards")
            .selectExpr("card_key", *columns)
            .dropDuplicates(["card_key"])
        )

    def _with_keywords(self, df: DataFrame) -> DataFrame:
        keywords_agg = collect_list("keyword").alias("keywords")
        keywords_by_card = self._table("keywords").groupBy("card_key").agg(keywords_agg)
        return df.join(keywords_by_card, "card_key", "left").withColumn(
            "keywords", coalesce("keywords", array())
        )
