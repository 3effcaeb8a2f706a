"""Exact set similarity join that finds pairs of groups by the Jaccard similarity of their members."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    log2,
    min_by,
    struct,
    when,
)

from cardloom.operators.graphs import connected_components
from cardloom.operators.joins import explode_salts, lookup_join, salt_count, hash_salt
from cardloom.sources.scratch import ScratchSpace

# A member is frequent if it belongs to more groups than this, and rare otherwise.
FREQUENT_MEMBER_THRESHOLD = 16

_JOIN_KEYS = ["member", "salt"]


def find_overlapping_groups(
    members: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    widespread_above: int = FREQUENT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Find every pair of groups whose Jaccard similarity is at least ``threshold``.

    Args:
        members: One row per ``member``, with an array of its ``groups``.
        groups: One row per ``group`` to consider.
        threshold: Minimum Jaccard similarity; must be greater than 0.
        widespread_above: Group count above which a member is frequent. Affects performance only,
            never the result.

    Returns:
        Pairs with ``group_a`` < ``group_b``, their ``size_a`` and ``size_b``, and the number of
        ``shared`` members.

    Members with identical group lists are collapsed into one weighted member. A rare member yields
    a candidate pair only if the group sizes allow the threshold. A frequent member yields one only
    if it and the members at least as frequent could reach the threshold alone, which is the prefix
    filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). The
    remaining candidates are verified by looking up their frequent members. A member of every group
    therefore does not cause an all-pairs comparison, and no qualifying pair is missed.
    """
    scratch = ScratchSpace(members.sparkSession)
    entries = scratch.save(
        _build_postings(_bundles(members, scratch), groups, widespread_above)
    )
    smaller, larger = _prefix_filter(entries, threshold)
    return _verified(smaller.join(larger, _JOIN_KEYS), entries, threshold, scratch)


def find_overlap_components(
    members: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    widespread_above: int = FREQUENT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Find the connected components of the pairs defined by ``find_overlapping_groups``.

    Returns each paired group as ``node``, with its component's minimum node as ``component``.

    This does not require every pair. Groups sharing a frequent member are first compared with only
    a few pivots, one per log2 size bucket, which connects a large cluster of similar groups with one
    edge each. A second phase compares them with the rest, but only across different components.
    """
    scratch = ScratchSpace(members.sparkSession)
    entries = scratch.save(
        _build_postings(_bundles(members, scratch), groups, widespread_above)
    )
    smaller, larger = _prefix_filter(entries, threshold)
    pivots = (
        smaller.where("tier > 0")
        .groupBy(*_JOIN_KEYS, floor(log2("size_a")))
        .agg(
            min_by(struct(*smaller.columns), struct("size_a", "group_a")).alias("pivot")
        )
    )
    matches = (
        smaller.where("tier = 0")
        .union(pivots.select("pivot.*"))
        .join(larger, _JOIN_KEYS)
    )
    edge_exprs = ("group_a AS a", "group_b AS b")
    components = connected_components(
        _verified(matches, entries, threshold, scratch).selectExpr(*edge_exprs)
    )

    component_labels = components.toDF("group", "family")
    frequent_entries = lookup_join(
        entries.where("tier > 0"), component_labels, ["group"], ["member"], "left"
    )
    frequent_entries = scratch.save(
        frequent_entries.withColumn("family", coalesce("family", "group"))
    )
    smaller, larger = _prefix_filter(frequent_entries, threshold)
    matches = (
        smaller.join(larger.select(*_JOIN_KEYS, "family_b").distinct(), _JOIN_KEYS)
        .where("family_a <> family_b")
        .join(larger, [*_JOIN_KEYS, "family_b"])
    )
    # Pairs that also share a rare member were handled in the first phase, so undercounting is safe.
    cross_edges = scratch.save(
        _verified(matches, entries, threshold, scratch).selectExpr(*edge_exprs)
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


def _bundles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.save(
        members.groupBy(
            expr("sort_array(array_distinct(array_compact(groups))) AS groups")
        ).agg(F.min("member").alias("member"), count("*").alias("weight"))
    )


def _verified(
    meetings: DataFrame, entries: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the candidate pairs in ``meetings`` that meet the Jaccard threshold."""

    def meets_threshold(overlap: str) -> Column:
        """Test overlap / (size_a + size_b - overlap) >= threshold using integer arithmetic."""
        numerator = threshold.numerator
        denominator = threshold.denominator
        return expr(
            f"{numerator + denominator} * ({overlap}) >= {numerator} * (size_a + size_b)"
        )

    candidates = (
        meetings.where("size_a < size_b OR (size_a = size_b AND group_a < group_b)")
        .where(meets_threshold("least(reach_a, reach_b)"))
        .groupBy("group_a", "group_b", "size_a", "size_b", "wide_a", "wide_b")
        .agg(expr("sum(if(tier = 0, weight, 0)) AS rare"))
        .where(meets_threshold("rare + least(wide_a, wide_b)"))
    )
    return (
        _with_intersection_size(scratch.save(candidates), entries.where("tier > 0"))
        .where(meets_threshold("shared"))
        .selectExpr(
            "least(group_a, group_b) AS group_a",
            "greatest(group_a, group_b) AS group_b",
            "if(group_a < group_b, size_a, size_b) AS size_a",
            "if(group_a < group_b, size_b, size_a) AS size_b",
            "shared",
        )
    )


def _build_postings(
    weighted_members: DataFrame, groups: DataFrame, widespread_above: int
) -> DataFrame:
    """Build an inverted index with one entry per group and weighted member that it may share.

    ``tier`` is 0 for a rare member, otherwise its group count. ``reach`` counts the group's members
    at that tier or above, ``wide`` its frequent members and ``size`` all of them. The window sums
    run over one row per tier, so a very large group is never sorted in a single task.
    """
    entries = weighted_members.selectExpr(
        "member",
        "weight",
        "size(groups) > 1 AS is_shared",
        f"if(size(groups) > {widespread_above}, size(groups), 0) AS tier",
        "explode(groups) AS group",
    )
    group_window = Window.partitionBy("group")
    tiers = (
        entries.groupBy("group", "tier")
        .agg(F.sum("weight").alias("members"))
        .join(groups, "group", "left_semi")
        .select(
            "group",
            "tier",
            F.sum("members").over(group_window).alias("size"),
            F.sum(expr("if(tier > 0, members, 0)")).over(group_window).alias("wide"),
            F.sum("members").over(group_window.orderBy(desc("tier"))).alias("reach"),
        )
    )
    shared_entries = entries.where("is_shared").drop("is_shared")
    return lookup_join(shared_entries, tiers, ["group", "tier"], spread_by=["member"])


def _prefix_filter(
    entries: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix entries for both join sides: smaller group ``a`` and larger group ``b``.

    Frequent members are salted so that their groups are not all joined in a single task.
    """

    def build_join_side(
        suffix: str, min_overlap_ratio: Fraction, salt: Column
    ) -> DataFrame:
        in_prefix = f"{min_overlap_ratio.denominator} * reach >= {min_overlap_ratio.numerator} * size"
        renames = {
            name: f"{name}_{suffix}"
            for name in ("group", "size", "wide", "reach", "family")
        }
        return (
            entries.where(in_prefix)
            .withColumn("salt", salt)
            .withColumnsRenamed(renames)
        )

    # Both sides are large, so sqrt(shuffle partitions) salts balance replication and parallelism.
    num_salts = when(
        col("tier") > 0, math.isqrt(salt_count(entries.sparkSession)) + 1
    ).otherwise(1)
    smaller = build_join_side(
        "a", 2 * threshold / (1 + threshold), explode_salts(num_salts)
    )
    larger = build_join_side("b", threshold, hash_salt(["group"], num_salts)).drop(
        "weight", "tier"
    )
    return smaller, larger


def _with_intersection_size(
    candidates: DataFrame, frequent_entries: DataFrame
) -> DataFrame:
    """Compute each pair's intersection size as the sum of its shared rare and frequent members."""
    pair_cols = ["group_a", "group_b", "size_a", "size_b"]
    # Start from the group with fewer frequent members and look each one up in the other group.
    probes = candidates.where("least(wide_a, wide_b) > 0").selectExpr(
        *pair_cols,
        "if(wide_a <= wide_b, group_a, group_b) AS group",
        "if(wide_a <= wide_b, group_b, group_a) AS other",
    )
    probe_members = lookup_join(
        probes,
        frequent_entries.select("group", "member", "weight"),
        ["group"],
        ["other"],
    )
    shared_members = lookup_join(
        probe_members,
        frequent_entries.selectExpr("group AS other", "member"),
        ["other", "member"],
        ["group"],
    )
    return (
        candidates.selectExpr(*pair_cols, "rare AS weight")
        .unionByName(shared_members.select(*pair_cols, "weight"))
        .groupBy(*pair_cols)
        .agg(F.sum("weight").alias("shared"))
    )
