"""Entry points that run each analysis on the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.analyses import (
    colors,
    creatures,
    design_shifts,
    families,
    mechanics,
    popularity,
    readability,
    release_review,
    reprints,
    set_contents,
    set_norms,
    set_significance,
    text_themes,
    trends,
)
from cardloom.model.catalog import SourceCatalog
from cardloom.sources.tables import read_table


def design_complexity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize text size, rulings, complexity, and multicolored and multi-face designs per era."""
    return trends.design_complexity_trend(SourceCatalog.read(spark, data_dir))


def complexity_trend_undated_apart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complexity trend with undated cards in their own row, not in the latest era."""
    return trends.design_complexity_trend(
        SourceCatalog.read(spark, data_dir), undated="Undated"
    )


def early_rulings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rulings per card by era, overall and within each card's first year."""
    return trends.early_rulings_trend(SourceCatalog.read(spark, data_dir))


def design_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in each design metric."""
    return design_shifts.design_shift_dates(SourceCatalog.read(spark, data_dir))


def rules_readability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentence length and new vocabulary in rules text per year."""
    return readability.rules_readability_trend(SourceCatalog.read(spark, data_dir))


def popularity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate design features with card popularity per era."""
    return popularity.popularity_correlations(SourceCatalog.read(spark, data_dir))


def mana_curve_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mana value distribution per era."""
    return trends.mana_curve_by_era(SourceCatalog.read(spark, data_dir))


def keyword_density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword density for permanent and non-permanent cards per era."""
    return trends.keyword_density_trend(SourceCatalog.read(spark, data_dir))


def complexity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the era-over-era growth in complexity by card type."""
    return trends.complexity_drivers(SourceCatalog.read(spark, data_dir))


def yearly_complexity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize complexity per year, including the median and a five-year trailing mean."""
    return trends.yearly_complexity_trend(SourceCatalog.read(spark, data_dir))


def approx_complexity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of complexity per era."""
    return trends.approx_complexity_quantiles(SourceCatalog.read(spark, data_dir))


def approx_cards_in_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cards printed per year and over a trailing five-year window."""
    return trends.approx_cards_in_print(SourceCatalog.read(spark, data_dir))


def format_legality_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize playable and banned cards by era and format."""
    return trends.format_legality_by_era(SourceCatalog.read(spark, data_dir))


def creature_stat_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute creature stats per mana in each era, overall and by color."""
    return creatures.creature_stat_efficiency_trend(SourceCatalog.read(spark, data_dir))


def outclassed_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the later creatures of the same colors that dominate each creature's printed stats."""
    return creatures.outclassed_creatures(SourceCatalog.read(spark, data_dir))


def mechanic_frequency_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of the top 20 mechanics among each color's monocolored cards."""
    return colors.mechanic_frequency_by_color(SourceCatalog.read(spark, data_dir))


def mechanic_color_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each common mechanic's top two colors and the gap between their shares."""
    return colors.mechanic_color_concentration(SourceCatalog.read(spark, data_dir))


def mechanic_color_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five colors by share for each common mechanic."""
    return colors.mechanic_color_shares(SourceCatalog.read(spark, data_dir))


def mechanic_color_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each common mechanic's dominant color across eras."""
    return colors.mechanic_color_drift(SourceCatalog.read(spark, data_dir))


def color_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of mechanic usage for each era and color pair."""
    return colors.color_distinctness(SourceCatalog.read(spark, data_dir))


def mechanic_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mechanic's first, peak and last year, and its longest usage gap."""
    return mechanics.mechanic_lifecycle(SourceCatalog.read(spark, data_dir))


def mechanic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card counts and lift for each pair of co-occurring mechanics."""
    return mechanics.mechanic_pairs(SourceCatalog.read(spark, data_dir))


def mechanic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mechanic's PageRank in the co-occurrence graph."""
    return mechanics.mechanic_centrality(SourceCatalog.read(spark, data_dir))


def frequent_trait_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of colors, types and keywords."""
    return mechanics.frequent_trait_sets(SourceCatalog.read(spark, data_dir))


def rules_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of co-occurring phrases in rules text, by color and era."""
    return text_themes.rules_text_themes(SourceCatalog.read(spark, data_dir))


def expansion_set_design_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded design metrics for each expansion."""
    return set_norms.expansion_set_design_profile(SourceCatalog.read(spark, data_dir))


def set_metric_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of eleven design metrics over all profiled sets."""
    return set_norms.set_metric_baseline(SourceCatalog.read(spark, data_dir))


def set_deviation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profiled set's deviation from the baseline."""
    return set_norms.set_deviation_scores(SourceCatalog.read(spark, data_dir))


def set_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten expansion and core sets with the highest deviation scores."""
    return set_norms.set_outliers(SourceCatalog.read(spark, data_dir))


def set_outlier_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each expansion and core set's deviation against random sets of the same size."""
    return set_significance.set_outlier_significance(
        SourceCatalog.read(spark, data_dir)
    )


def masked_set_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets that become outliers once more extreme sets are excluded from the baseline."""
    return set_norms.masked_set_outliers(SourceCatalog.read(spark, data_dir))


def trailing_set_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each expansion and core set with releases from the preceding five years."""
    return set_norms.trailing_set_outliers(SourceCatalog.read(spark, data_dir))


def similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each set's five nearest neighbors by design profile."""
    return set_norms.similar_sets(SourceCatalog.read(spark, data_dir))


def set_theme_or_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outlier set's deviation as theme, drift or inconclusive."""
    return release_review.set_theme_or_drift(SourceCatalog.read(spark, data_dir))


def most_complex_cards_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most complex cards in each set."""
    return set_contents.most_complex_cards_per_set(SourceCatalog.read(spark, data_dir))


def set_signature_mechanics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's top three mechanics by lift over the catalog-wide rate."""
    return set_contents.set_signature_mechanics(SourceCatalog.read(spark, data_dir))


def functional_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with identical designs but different names."""
    return reprints.functional_reprints(SourceCatalog.read(spark, data_dir))


def new_card_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean complexity of new cards and reprints per dated set."""
    return reprints.new_card_set_profile(SourceCatalog.read(spark, data_dir))


def reprint_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between release dates for each reprinted card."""
    return reprints.reprint_gaps(SourceCatalog.read(spark, data_dir))


def set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sets whose card pools have high Jaccard similarity."""
    return reprints.set_overlap(SourceCatalog.read(spark, data_dir))


def reprint_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sets into connected components linked by high card pool overlap."""
    return reprints.reprint_lineages(SourceCatalog.read(spark, data_dir))


def set_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each set's root and depth in the set hierarchy, flagging orphans and cycles."""
    return families.set_family_roots(read_table(spark, data_dir, "raw_sets"))


def set_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sets, cards and release date range of each product family."""
    catalog = SourceCatalog.read(spark, data_dir)
    return families.set_family_profile(catalog, catalog.raw_sets)
