"""Readability metrics for rules text: sentence length and vocabulary growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    transform,
)

from cardloom.model.catalog import Catalog
from cardloom.model.semantic import FIRST_PRINTING_YEAR
from cardloom.model.warehouse import with_first_printing
from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import ScratchSpace

_YEAR_COLUMN = "first_printing_year"
_WORD_PATTERN = r"\p{L}+"
# Matches start at the first letter, so sentences without words are skipped.
_SENTENCE_PATTERN = r"\p{L}[^.!?\n]*"


def rules_readability_trend(catalog: Catalog) -> DataFrame:
    """Count words, sentences and previously unseen words per first printing year.

    A word is a lowercased sequence of letters. Each face's own name is ignored, and undated
    cards are excluded.
    """
    scratch = ScratchSpace(catalog.sets.sparkSession)
    faces_df = scratch.save(_compute_face_metrics(catalog))
    words_df = faces_df.select(
        _YEAR_COLUMN, "card_key", explode("vocabulary").alias("word")
    )
    word_counts_df = scratch.save(
        words_df.groupBy(_YEAR_COLUMN, "word").agg(count("*").alias("size"))
    )
    first_seen_df = word_counts_df.groupBy("word").agg(
        F.min(_YEAR_COLUMN).alias(_YEAR_COLUMN)
    )
    new_word_cards_df = lookup_join(
        words_df,
        first_seen_df,
        [_YEAR_COLUMN, "word"],
        ["card_key"],
        "semi",
        word_counts_df,
    )

    yearly_df = faces_df.groupBy(_YEAR_COLUMN).agg(
        expr("count_if(face_index = 0) AS cards"),
        expr("sum(words) AS words"),
        expr("sum(sentences) AS sentences"),
        expr("try_divide(sum(words), sum(sentences)) AS words_per_sentence"),
    )
    count_sources = {
        "vocabulary": word_counts_df,
        "new_words": first_seen_df,
        "cards_with_new_words": new_word_cards_df.select(
            _YEAR_COLUMN, "card_key"
        ).distinct(),
    }
    for name, df in count_sources.items():
        yearly_df = yearly_df.join(
            df.groupBy(_YEAR_COLUMN).agg(count("*").alias(name)), _YEAR_COLUMN, "left"
        )
    return yearly_df.fillna(0, list(count_sources))


def _compute_face_metrics(catalog: Catalog) -> DataFrame:
    key_cols = ["card_key", "face_index"]
    faces_df = (
        catalog.faces.withColumn("text", replace("text", "name", lit("~")))
        .withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .select(
            *key_cols,
            "printings",
            size("words").alias("words"),
            regexp_count("text", lit(_SENTENCE_PATTERN)).alias("sentences"),
            array_distinct(transform("words", lower)).alias("vocabulary"),
        )
    )
    dated_df = with_first_printing(faces_df, catalog.sets, key_cols).where(
        "first_printing_date IS NOT NULL"
    )
    return dated_df.withColumn(_YEAR_COLUMN, expr(FIRST_PRINTING_YEAR)).drop(
        "printings"
    )
