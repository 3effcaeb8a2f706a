"""Discover non-keyword mechanics by clustering phrases that co-occur in rules text.

Text is split into clauses, with the card's name (~), numbers (#) and proper names (@) masked.
Two words form a collocation if one of them often appears next to the other. Splitting clauses at
all other word boundaries yields variable-length phrases without a game-specific vocabulary. Phrases
from different clauses share an edge if they co-occur on a face significantly more often than
expected by chance, and each connected component is a theme. Generic phrases co-occur evenly with
all others, so they are not assigned to a theme.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lag,
    least,
    lit,
    log,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from cardloom.functions.nested import count_true_flags, add_rollup_tag
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.model.semantic import FIRST_PRINTING_YEAR
from cardloom.model.vocabulary import COLOR_FLAGS, COLORS
from cardloom.model.warehouse import with_first_printing
from cardloom.operators.aggregates import overall_value, top_n_per_group
from cardloom.operators.graphs import connected_components
from cardloom.operators.joins import attach_totals, lookup_join
from cardloom.sources.scratch import ScratchSpace

# A bigram is a collocation if it accounts for at least this share of the rarer word's occurrences.
MIN_COLLOCATION_SHARE = 1 / 3

# An edge needs a lift of at least MIN_EDGE_LIFT and must be significant enough that at most
# EXPECTED_FALSE_EDGES false positives are expected across all pairs. To keep themes from merging,
# they are seeded from mutual nearest neighbors; every other phrase with an edge is attached to its
# nearest neighbor.
MIN_EDGE_LIFT = 1.5
EXPECTED_FALSE_EDGES = 1
NUM_NEAREST_PHRASES = 5
PHRASES_PER_THEME_NAME = 3

_CLAUSE_DELIMITER_PATTERN = r' ?[\n.,;:!?()"•—] ?'


def rules_text_themes(catalog: Catalog, min_faces: int = 5) -> DataFrame:
    """Return face counts and prevalence metrics per theme, color and era.

    A theme is named after its most frequent ``phrases``. Each phrase must appear on at least
    ``min_faces`` faces, regardless of catalog size. A face has a theme if it contains any of the
    theme's phrases.

    ``share`` is the fraction of faces in the color and era that have the theme. ``color_lift``
    divides it by the theme's share of all faces in the era, and ``share_change`` is the difference
    from the previous era in which the color had the theme. ``theme_share`` is the theme's share of
    all faces; no minimum share is applied.
    """
    scratch = ScratchSpace(catalog.sets.sparkSession)
    faces, face_stats = scratch.save_measured(_extract_face_clauses(catalog))

    # Clauses are heavily duplicated, so tokenize each distinct clause only once.
    keywords = faces.select(explode("keywords").alias("keyword")).select(
        lower("keyword")
    )
    clauses = scratch.save(
        faces.select(explode("clauses").alias("clause"))
        .groupBy("clause")
        .agg(count("*").alias("uses"))
        .join(keywords.toDF("clause").distinct(), "clause", "left_anti")
    )
    phrases = scratch.save(_extract_phrases(clauses, min_faces))

    face_key = ["card_key", "face_index"]
    group_columns = ["color", "release_period"]
    face_clauses = faces.select(
        *face_key, *group_columns, explode_outer("clauses").alias("clause")
    )
    occurrences = scratch.save(
        lookup_join(
            face_clauses, phrases, ["clause"], spread_by=["card_key"], how="left"
        )
        .withColumn("phrase", explode_outer("phrases"))
        .groupBy(*face_key, *group_columns, "phrase")
        .agg(F.min(xxhash64("clause")).alias("clause"))
    )
    phrase_counts = occurrences.groupBy("phrase").agg(count("phrase").alias("size"))
    frequent_phrases = scratch.save(phrase_counts.where(col("size") >= min_faces))
    frequent_occurrences = lookup_join(
        occurrences, frequent_phrases, ["phrase"], ["card_key"], sizes=frequent_phrases
    )
    edges = _find_significant_edges(
        scratch.save(_meetings(frequent_occurrences, face_key)), face_stats["row_count"]
    )
    themes = scratch.save(
        _build_themes(
            _filter_nearest_neighbor_edges(scratch.save(edges)), frequent_phrases
        )
    )
    theme_phrases = themes.select("theme", explode("phrases").alias("phrase"))
    theme_counts = (
        lookup_join(
            occurrences,
            theme_phrases,
            ["phrase"],
            ["card_key"],
            "left",
            frequent_phrases,
        )
        .groupBy(*face_key, *group_columns)
        .agg(collect_set("theme").alias("themes"))
        .withColumn("theme", explode(add_rollup_tag(col("themes"))))
        .groupBy("theme", *group_columns)
        .agg(count("*").alias("faces"))
    )
    theme_share = col("theme_faces") / face_stats["row_count"]
    return (
        _with_theme_shares(theme_counts)
        .withColumn("theme_share", theme_share)
        .join(themes, "theme")
    )


def _meetings(occurrences: DataFrame, face_key: list[str]) -> DataFrame:
    """Count raw (``faces``) and weighted (``votes``) co-occurrences of frequent phrases ``a``, ``b``.

    On each face, a phrase's weight of 1 is split among its co-occurring phrases so that long texts
    do not connect everything. Pairs are generated only within a single face.
    """
    return (
        occurrences.groupBy(*face_key)
        .agg(collect_list(struct("phrase", "size", "clause")).alias("held"))
        .selectExpr("inline(held) AS (a, size_a, clause)", "held")
        .selectExpr(
            "a", "size_a", "filter(held, other -> other.clause <> clause) AS others"
        )
        .selectExpr(
            "a", "size_a", "inline(others)", "try_divide(1, size(others)) AS vote"
        )
        .groupBy("a", "size_a", col("phrase").alias("b"), col("size").alias("size_b"))
        .agg(
            expr("count(*) AS faces"),
            expr("sum(vote) AS votes"),
            expr("sum(vote * vote) / sum(vote) AS usual_vote"),
        )
    )


def _find_significant_edges(pairs: DataFrame, total_faces: int) -> DataFrame:
    """Return pairs ``a``, ``b`` whose raw and weighted co-occurrence counts both exceed expectation.

    Counts for rare phrases are too low for a normal approximation, so significance is tested with
    the Poisson log-likelihood ratio. The p-value is below ``exp(-log_likelihood_ratio)``.
    """
    marginal_a, marginal_b = (
        F.sum("votes").over(Window.partitionBy(endpoint)) for endpoint in "ab"
    )
    lift = col("votes") / col("expected")
    log_likelihood_ratio = expr(
        "(votes * ln(votes / expected) - votes + expected) / usual_vote"
    )
    totals = pairs.agg(F.sum("votes").alias("all_votes"), count("*").alias("all_pairs"))
    return (
        attach_totals(pairs, totals)
        .withColumn("expected", marginal_a * marginal_b / col("all_votes"))
        .where(
            (lift >= MIN_EDGE_LIFT)
            & (log_likelihood_ratio >= log(col("all_pairs") / EXPECTED_FALSE_EDGES))
        )
        .where(expr("faces / size_a / size_b") * total_faces >= MIN_EDGE_LIFT)
        .select("a", "b", lift.alias("lift"))
    )


def _filter_nearest_neighbor_edges(edges: DataFrame) -> DataFrame:
    """Keep mutual nearest-neighbor edges, plus the highest-lift edge of each remaining phrase.

    A phrase that contributes a single edge cannot merge two themes.
    """
    by_lift = [desc("lift"), asc("b")]
    nearest_edges = top_n_per_group(edges, ["a"], by_lift, NUM_NEAREST_PHRASES, "rank")
    mutual_edges = nearest_edges.select("a", "b").intersect(
        nearest_edges.select("b", "a")
    )
    fallback_edges = edges.union(edges.select("b", "a", "lift")).join(
        mutual_edges.select("a"), "a", "left_anti"
    )
    return mutual_edges.union(
        top_n_per_group(fallback_edges, ["a"], by_lift, 1, "rank").select("a", "b")
    )


def _build_themes(edges: DataFrame, frequent_phrases: DataFrame) -> DataFrame:
    """Return each connected component's theme name and ``phrases``, most frequent phrase first."""
    phrases_by_frequency = sort_array(collect_list(struct(-col("size"), "phrase")))[
        "phrase"
    ]
    theme_name = array_join(F.slice("phrases", 1, PHRASES_PER_THEME_NAME), " / ")
    return (
        connected_components(edges)
        .withColumnRenamed("node", "phrase")
        .join(frequent_phrases, "phrase")
        .groupBy("component")
        .agg(phrases_by_frequency.alias("phrases"))
        .select(theme_name.alias("theme"), "phrases")
    )


def _split_clauses(text: Column, card_name: Column) -> Column:
    masked = regexp_replace(replace(text, card_name, lit("~")), r"[\h\r]+", " ")
    masked = regexp_replace(masked, r"[0-9]+", "#")
    masked = regexp_replace(masked, r"(?<=\p{L}) \p{Lu}\p{L}*", " @")
    return array_remove(
        array_distinct(split(lower(trim(masked)), _CLAUSE_DELIMITER_PATTERN)), ""
    )


def _extract_face_clauses(catalog: Catalog) -> DataFrame:
    color = coalesce(
        when(count_true_flags(map(col, COLOR_FLAGS)) > 1, "Multicolored"),
        *(when(col(f"is_{name}"), name.title()) for name in COLORS),
        lit("Colorless"),
    )
    face_key = ["card_key", "face_index"]
    faces = catalog.faces.withColumns(
        {"color": color, "clauses": _split_clauses(col("text"), col("name"))}
    ).select(*face_key, "color", "clauses", "keywords", "printings")
    return with_first_printing(faces, catalog.sets, face_key).select(
        *face_key, "color", release_period(FIRST_PRINTING_YEAR), "clauses", "keywords"
    )


def _extract_phrases(clauses: DataFrame, min_count: int) -> DataFrame:
    """Split each distinct clause into ``phrases``, dropping those without a content word."""
    tokens_expr = "transform(words, (word, i) -> struct(i AS place, get(words, i - 1) AS before, word))"
    tokens = clauses.withColumn("words", split("clause", " ")).selectExpr(
        "clause", "uses", f"inline({tokens_expr})"
    )
    delimited_token = concat(when(col("is_bond"), " ").otherwise("\n"), "word")
    ordered_tokens = sort_array(
        collect_list(struct("place", delimited_token.alias("text")))
    )
    stop_words = lit([*StopWordsRemover.loadDefaultStopWords("english"), ""])

    def has_content_word(phrase: Column) -> Column:
        return size(array_except(split(phrase, r"[^\p{L}']+"), stop_words)) > 0

    return (
        lookup_join(
            tokens,
            _find_collocations(tokens, min_count),
            ["before", "word"],
            ["clause"],
            "left",
        )
        .groupBy("clause")
        .agg(split(array_join(ordered_tokens["text"], ""), "\n").alias("phrases"))
        .withColumn("phrases", F.filter("phrases", has_content_word))
    )


def _find_collocations(tokens: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent bigrams that qualify as collocations. A proper name ends a phrase."""
    is_frequent = col("uses") >= min_count
    unigrams = (
        tokens.groupBy("word").agg(F.sum("uses").alias("uses")).where(is_frequent)
    )
    bigrams = (
        tokens.groupBy("before", "word")
        .agg(F.sum("uses").alias("uses"))
        .where(is_frequent)
    )
    return (
        bigrams.where("before <> '@'")
        .join(unigrams.toDF("before", "before_uses"), "before")
        .join(unigrams.toDF("word", "word_uses"), "word")
        .where(col("uses") >= MIN_COLLOCATION_SHARE * least("before_uses", "word_uses"))
        .selectExpr("before", "word", "true AS is_bond")
    )


def _with_theme_shares(theme_counts: DataFrame) -> DataFrame:
    """Add share metrics for each theme. The share threshold bounds the number of themes."""
    theme_window = Window.partitionBy("theme")
    era_window = Window.partitionBy("theme", "release_period")
    lag_window = Window.partitionBy("theme", "color").orderBy("release_period")
    share = col("faces") / overall_value("faces", "theme", "color", "release_period")
    era_share = col("era_faces") / overall_value(
        "era_faces", "theme", "color", "release_period"
    )
    return (
        theme_counts.withColumns(
            {
                "theme_faces": F.sum("faces").over(theme_window),
                "era_faces": F.sum("faces").over(era_window),
            }
        )
        .withColumns({"share": share, "color_lift": share / era_share})
        .where("theme IS NOT NULL")
        .withColumn("share_change", col("share") - lag("share").over(lag_window))
        .drop("era_faces")
    )
