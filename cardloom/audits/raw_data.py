"""Audits that measure the impact of the scope rules and validate assumptions about the raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    map_keys,
    max_by,
    transform,
    try_divide,
    when,
)

from cardloom.changes.card_feed import parse_card_feed
from cardloom.functions.nested import flatten_arrays, differing_fields, count_true_flags
from cardloom.model.catalog import SourceCatalog, explode_set_ids
from cardloom.model.scope import (
    PAPER_CONSTRUCTED,
    ScopeRules,
    card_exclusions,
    card_verdict,
    set_verdict,
)
from cardloom.model.staging import (
    CARD_LEVEL_FIELDS,
    face_count,
    front,
    stage_sets,
    with_card_id,
)
from cardloom.operators.aggregates import alias_columns, with_column_computed_once
from cardloom.operators.joins import lookup_join
from cardloom.operators.rules import KEPT
from cardloom.sources.archives import EXTRACTED, open_archives
from cardloom.sources.schemas import FACE_FIELDS


def scope_rule_hits(
    raw_cards: DataFrame, rules: ScopeRules = PAPER_CONSTRUCTED
) -> DataFrame:
    """Count the cards matching each exclusion rule, multiple rules or no rule, per source file.

    Each rule is evaluated independently.
    """
    exclusions = card_exclusions(rules)
    hit_count = count_true_flags(map(col, exclusions))
    return (
        raw_cards.select("source_file", *alias_columns(exclusions))
        .groupBy("source_file")
        .agg(
            count("*").alias("cards"),
            *(count_if(reason).alias(reason) for reason in exclusions),
            count_if(hit_count > 1).alias("several_rules"),
            count_if(hit_count == 0).alias(KEPT),
        )
    )


def card_ids(raw_cards: DataFrame) -> DataFrame:
    """Return each card's ID and how many cards share it. Only duplicate IDs are joined back."""
    ids = with_card_id(raw_cards).selectExpr("card_key", "card_id AS id")
    duplicate_ids = ids.groupBy("id").count().where("count > 1")
    return lookup_join(
        ids, duplicate_ids, ["id"], spread_by=["card_key"], how="left"
    ).selectExpr("card_key", "id", "coalesce(count, 1) AS cards_with_id")


def front_face_consistency(raw_cards: DataFrame) -> DataFrame:
    """Report card-level fields where another face differs from the front face used by staging."""
    fields = {
        name: FACE_FIELDS[name] for name in (*CARD_LEVEL_FIELDS.values(), "keywords")
    }
    projected_faces = arrays_zip(*(col("faces")[name].alias(name) for name in fields))
    mismatched_fields = differing_fields(col("front"), col("face"), fields)
    return (
        raw_cards.where(face_count() > 1)
        .select("card_key", projected_faces.alias("faces"))
        .selectExpr(
            "card_key", "faces[0] AS front", "posexplode(faces) AS (position, face)"
        )
        .where("position > 0")
        .select("card_key", "position", explode(mismatched_fields).alias("field_name"))
        .groupBy("card_key", "field_name")
        .agg(
            count("*").alias("differing_faces"),
            F.min("position").cast("bigint").alias("first_face_index"),
        )
    )


def unresolved_printings(catalog: SourceCatalog) -> DataFrame:
    """Report referenced set codes that do not resolve to an in-scope set with a release date.

    Each row includes the reason and the number of cards that remain undated.
    """
    known_sets = stage_sets(
        catalog.raw_sets.withColumn("verdict", set_verdict(catalog.rules)),
        carry=["verdict"],
    ).selectExpr("id AS set_id", "verdict", "release_date")
    reason = (
        when(isnull("verdict"), "unknown_set")
        .when(col("verdict") != KEPT, "out_of_scope")
        .when(isnull("release_date"), "undated")
    )
    return (
        catalog.cards.select("first_printing_date", explode_set_ids())
        .where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            count("*").alias("cards"),
            count_if(isnull("first_printing_date")).alias("undated_cards"),
        )
        .join(known_sets.distinct(), "set_id", "left")
        .select(
            col("set_id").alias("set_code"),
            reason.alias("reason"),
            "cards",
            "undated_cards",
        )
        .where("reason IS NOT NULL")
    )


def set_coverage(catalog: SourceCatalog) -> DataFrame:
    """Compare each in-scope set's published size with its total and in-scope card counts.

    A set's profile is based only on in-scope cards, so it may be unreliable if ``coverage`` is low.
    """
    is_kept = (card_verdict(catalog.rules) == KEPT).alias("is_kept")
    card_counts = (
        catalog.raw_cards.select(front("printings").alias("printings"), is_kept)
        .select(explode_set_ids(), "is_kept")
        .groupBy("set_id")
        .agg(count("*").alias("listed_cards"), count_if("is_kept").alias("kept_cards"))
    )
    return (
        catalog.sets.selectExpr("id AS set_id", "total_cards AS published_cards")
        .join(card_counts, "set_id", "left")
        .fillna(0, ["listed_cards", "kept_cards"])
        .withColumn("coverage", try_divide("kept_cards", "published_cards"))
    )


def archives_to_refetch(archives: DataFrame) -> DataFrame:
    """Return URLs with no successfully extracted download, along with the last attempt's status."""
    return (
        open_archives(archives, with_documents=False)
        .groupBy("download_url")
        .agg(
            count("*").alias("attempts"),
            max_by("status", "archive_id").alias("last_status"),
            bool_or(col("status") == EXTRACTED).alias("has_succeeded"),
        )
        .where("NOT has_succeeded")
        .drop("has_succeeded")
    )


def unknown_field_report(card_feed: DataFrame) -> DataFrame:
    """Report face fields in the card change feed that are not in the declared schema."""
    keys_per_face = transform(
        from_json("faces_json", "array<map<string,string>>"), map_keys
    )
    unknown_fields = array_except(flatten_arrays(keys_per_face), lit(list(FACE_FIELDS)))
    # Fully parse and validate only the records that contain unknown fields.
    candidates = with_column_computed_once(card_feed, "extra", unknown_fields).where(
        "array_size(extra) > 0"
    )
    return (
        parse_card_feed(candidates)
        .where("status = 'upsert'")
        .withColumn("field_name", explode("extra"))
        .groupBy("field_name")
        .agg(
            count_distinct("feed_id").alias("records"),
            count_distinct("card_key").alias("cards"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
