"""Card design trends over time. Undated cards are assigned to the latest era."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    percentile_approx,
    sequence,
    transform,
    when,
    xxhash64,
)

from cardloom.functions.dates import parse_day
from cardloom.functions.nested import (
    array_count,
    keys_with_value,
    flags_to_labels,
    add_rollup_tag,
)
from cardloom.functions.numbers import round_places, round_whole
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.model.vocabulary import PERMANENT_TYPES, PLAYABLE_STATUSES, TYPE_FLAGS
from cardloom.operators.aggregates import flag_percent, flag_share, overall_value

TRAILING_YEARS = 5
PERCENTILES = (50, 90, 99)

# Quantiles have a relative rank error of at most 1/10,000; distinct counts have a standard error
# of 0.6%.
_QUANTILE_ACCURACY = 10_000
_HLL_LG_CONFIG_K = 15


def design_complexity_trend(catalog: Catalog, undated: str | None = None) -> DataFrame:
    """Return mean text length, ruling count and complexity per era.

    Also includes the percentages of multicolored and multi-face cards. If ``undated`` is set,
    cards without a first printing are grouped in a separate row with that label.
    """
    return catalog.cards.groupBy(release_period(undated=undated)).agg(
        round_whole(avg("text_tokens")).alias("avg_text_tokens_per_card"),
        round_places(avg("rulings_count"), 2).alias("avg_rulings_count_per_card"),
        round_whole(avg("design_complexity_score")).alias(
            "avg_design_complexity_score"
        ),
        round_whole(flag_share(col("is_multi")) * 100).alias(
            "percent_multicolored_cards"
        ),
        round_whole(flag_percent(col("face_count") > 1)).alias(
            "percent_multiface_cards"
        ),
    )


def keyword_density_trend(catalog: Catalog) -> DataFrame:
    """Return keyword count statistics per era for permanent and non-permanent cards.

    A card with types from both categories is classified as permanent.
    """
    is_permanent = expr(" OR ".join(f"is_{card_type}" for card_type in PERMANENT_TYPES))
    category = when(is_permanent, "Permanent").when(
        expr("is_instant OR is_sorcery"), "Non-Permanent"
    )
    keyword_count = col("keyword_count")
    return catalog.cards.groupBy(
        category.alias("card_type_category"), release_period()
    ).agg(
        round_places(avg(keyword_count), 2).alias(
            "avg_number_of_keyword_mechanics_in_category"
        ),
        F.max(keyword_count).alias("max_number_of_keyword_mechanics_in_category"),
        round_whole(flag_percent(keyword_count > 0)).alias(
            "percent_cards_with_keyword_mechanics"
        ),
    )


def complexity_drivers(catalog: Catalog) -> DataFrame:
    """Return card share, complexity and era-over-era complexity change per era and card type."""
    card_types = flags_to_labels(
        {card_type: col(flag) for flag, card_type in TYPE_FLAGS.items()}
    )
    card_types = when(expr(" OR ".join(TYPE_FLAGS)), card_types).otherwise(
        array(lit("other"))
    )
    lag_window = Window.partitionBy("card_type").orderBy("release_period")
    score = col("avg_complexity_score")
    return (
        catalog.cards.withColumn("card_type", explode(add_rollup_tag(card_types)))
        .groupBy(release_period(), "card_type")
        .agg(
            count("*").alias("cards"),
            avg("text_tokens").alias("avg_text_tokens"),
            avg("rulings_count").alias("avg_rulings_count"),
            avg("design_complexity_score").alias("avg_complexity_score"),
        )
        .withColumn(
            "card_share",
            col("cards") / overall_value("cards", "card_type", "release_period"),
        )
        .where("card_type IS NOT NULL")
        .select(
            "release_period",
            "card_type",
            "cards",
            "card_share",
            "avg_text_tokens",
            "avg_rulings_count",
            score,
            (score - lag(score).over(lag_window)).alias("complexity_change"),
        )
    )


def yearly_complexity_trend(catalog: Catalog) -> DataFrame:
    """Return the mean, exact median and trailing five-year mean of complexity per year.

    The median is computed from each year's score histogram to avoid sorting a year's cards in a
    single task.
    """
    year_window = Window.partitionBy("first_printing_year")
    histogram = (
        catalog.cards.where("first_printing_year IS NOT NULL")
        .groupBy("first_printing_year", col("design_complexity_score").alias("score"))
        .agg(count("*").alias("with_score"))
        .withColumn(
            "up_to_score", F.sum("with_score").over(year_window.orderBy("score"))
        )
        .withColumn("in_year", F.sum("with_score").over(year_window))
    )
    yearly_stats = histogram.groupBy("first_printing_year").agg(
        expr("sum(with_score) AS cards"),
        expr("sum(with_score * score) AS total"),
        expr("min(score) FILTER (WHERE 2 * up_to_score >= in_year) AS lower_middle"),
        expr("min(score) FILTER (WHERE 2 * up_to_score > in_year) AS upper_middle"),
    )
    # Unpartitioned windows are safe here: there is only one row per calendar year.
    cumulative_window = Window.orderBy("first_printing_year")
    trailing_window = cumulative_window.rangeBetween(1 - TRAILING_YEARS, 0)
    trailing_mean = F.sum("total").over(trailing_window) / F.sum("cards").over(
        trailing_window
    )
    return yearly_stats.select(
        "first_printing_year",
        "cards",
        F.sum("cards").over(cumulative_window).alias("cards_to_date"),
        expr("total / cards AS avg_complexity_score"),
        expr("(lower_middle + upper_middle) / 2 AS median_complexity_score"),
        trailing_mean.alias("trailing_avg_complexity_score"),
    )


def approx_complexity_quantiles(catalog: Catalog) -> DataFrame:
    """Estimate the median and upper percentiles of complexity per era using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        "design_complexity_score", fractions, _QUANTILE_ACCURACY
    )
    scores_by_percentile = map_from_arrays(
        lit(list(PERCENTILES)).cast("array<bigint>"), "scores"
    )
    return (
        catalog.cards.groupBy(release_period())
        .agg(count("*").alias("cards"), quantiles.alias("scores"))
        .select(
            "*", explode(scores_by_percentile).alias("percentile", "complexity_score")
        )
        .select("release_period", "percentile", "cards", "complexity_score")
    )


def approx_cards_in_print(catalog: Catalog) -> DataFrame:
    """Estimate the number of distinct cards printed per year and per trailing five-year window.

    The five-year count merges per-year HyperLogLog sketches instead of rescanning the cards.
    """
    yearly_sketches = (
        catalog.printings()
        .where("release_date IS NOT NULL")
        .groupBy(expr("bigint(year(release_date)) AS printed_in"))
        .agg(
            count("*").alias("printings"),
            hll_sketch_agg(xxhash64("card_key"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    window_end_years = sequence("printed_in", col("printed_in") + (TRAILING_YEARS - 1))
    is_printing_year = col("printed_in") == col("release_year")
    return (
        yearly_sketches.withColumn("release_year", explode(window_end_years))
        .groupBy("release_year")
        .agg(
            F.max(when(is_printing_year, col("printings"))).alias("printing_rows"),
            F.max(when(is_printing_year, hll_sketch_estimate("sketch"))).alias(
                "cards_in_year"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards_in_five_years"),
        )
        .where("printing_rows IS NOT NULL")
    )


def format_legality_by_era(catalog: Catalog) -> DataFrame:
    """Return playable and banned card counts, and the playable share, per play format and era."""

    def normalize_formats(formats: Column) -> Column:
        return array_distinct(transform(formats, lower))

    legalities = col("legalities")
    era_card_count = overall_value("cards", "format_name", "release_period")
    return (
        catalog.cards.select(
            release_period(),
            normalize_formats(map_keys(legalities)).alias("formats"),
            normalize_formats(keys_with_value(legalities, PLAYABLE_STATUSES)).alias(
                "playable"
            ),
            normalize_formats(keys_with_value(legalities, ["Banned"])).alias("banned"),
        )
        .withColumn("format_name", explode(add_rollup_tag(col("formats"))))
        .groupBy("format_name", "release_period")
        .agg(
            expr("count_if(array_contains(playable, format_name)) AS playable_cards"),
            expr("count_if(array_contains(banned, format_name)) AS banned_cards"),
            count("*").alias("cards"),
        )
        .withColumn("playable_share", col("playable_cards") / era_card_count)
        .where("format_name IS NOT NULL")
        .drop("cards")
    )


def early_rulings_trend(catalog: Catalog, window_days: int = 365) -> DataFrame:
    """Return the mean number of total and early rulings per dated card in each era.

    Rulings accumulate over time, which inflates the apparent complexity of older cards. Counting
    only those published within ``window_days`` days of the first printing makes eras comparable.
    Rulings dated before the first printing do not count as early.
    """

    def is_early(ruling_date: Column) -> Column:
        return datediff(parse_day(ruling_date), "first_printing_date").between(
            0, window_days
        )

    early_ruling_count = array_count(F.filter("ruling_dates", is_early))
    return (
        catalog.cards.where("first_printing_date IS NOT NULL")
        .withColumn("early_rulings", early_ruling_count)
        .groupBy(release_period())
        .agg(
            count("*").alias("cards"),
            avg("rulings_count").alias("avg_rulings"),
            avg("early_rulings").alias("avg_early_rulings"),
        )
    )


def mana_curve_by_era(catalog: Catalog) -> DataFrame:
    """Return the count, share and cumulative share of nonland cards per era and mana value."""
    era_window = Window.partitionBy("release_period")
    era_card_count = F.sum("cards").over(era_window)
    return (
        catalog.cards.where("NOT is_land AND mana_value IS NOT NULL")
        .groupBy(release_period(), "mana_value")
        .agg(count("*").alias("cards"))
        .withColumn("card_share", col("cards") / era_card_count)
        .withColumn(
            "cumulative_share",
            F.sum("cards").over(era_window.orderBy("mana_value")) / era_card_count,
        )
    )
