"""Graph algorithms as iterative joins, checkpointed to the shared checkpoint directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from cardloom.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
    with_salt_counts,
)
from cardloom.sources.scratch import ScratchSpace

CHECKPOINT_INTERVAL = 6


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve the root of each ``node`` (one row per node) by following ``parent`` pointers.

    Returns ``node``, ``root``, ``depth`` and ``root_parent``, the root's dangling parent reference
    if it has one. The last three are null for nodes that never reach a root.

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved node, so the
    iteration count is logarithmic in the longest chain. Only unresolved nodes are rewritten. Depths
    are contiguous, so once an iteration resolves nothing, every remaining node is on a cycle or
    leads into one.
    """
    scratch = ScratchSpace(edges.sparkSession)
    existing_nodes = edges.selectExpr("node AS parent", "true AS is_open")
    paths = lookup_join(
        edges, existing_nodes, ["parent"], spread_by=["node"], how="left"
    ).selectExpr(
        "node",
        "if(is_open, parent, node) AS reached",
        "if(is_open, 1L, 0L) AS depth",
        "if(is_open, NULL, parent) AS root_parent",
        "is_open IS TRUE AS is_open",
    )
    paths, counts = scratch.save_measured(paths, open=count_if("is_open"))
    resolved = paths.where("NOT is_open")
    unresolved = paths.where("is_open")
    while 0 < counts["open"] < counts["row_count"]:
        next_hops = resolved.unionByName(unresolved).withColumnRenamed("node", "via")
        paths = lookup_join(
            unresolved.selectExpr("node", "reached AS via", "depth AS covered"),
            next_hops,
            ["via"],
            spread_by=["node"],
        ).selectExpr(
            "node", "reached", "covered + depth AS depth", "root_parent", "is_open"
        )
        paths, counts = scratch.save_measured(paths, open=count_if("is_open"))
        resolved = resolved.unionByName(paths.where("NOT is_open"))
        unresolved = paths.where("is_open")
    return resolved.selectExpr(
        "node", "reached AS root", "depth", "root_parent"
    ).unionByName(unresolved.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with its ``component``.

    A component is identified by its minimum node. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is
    a star centered on that node. The neighbors of a high-degree node are only aggregated to their
    minimum, never collected.
    """
    scratch = ScratchSpace(edges.sparkSession)
    oriented_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        oriented_edges = scratch.save(oriented_edges)
        # Emit one row per endpoint: an edge points down from its high node and up from its low node.
        endpoints = oriented_edges.selectExpr(
            "low", "stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)"
        )
        nodes, counts = scratch.save_measured(
            endpoints.groupBy("node").agg(
                F.min("low").alias("component"),
                F.sum("down").alias("lower"),
                F.sum("up").alias("higher"),
                expr("sum(down) > 1 OR (sum(down) = 1 AND sum(up) > 0) AS is_open"),
            ),
            open=count_if("is_open"),
        )
        if not counts["open"]:
            return nodes.select("node", "component")
        oriented_edges = _small_star(_large_star(oriented_edges, nodes), nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of the node and its neighbors."""
    min_neighbors = nodes.selectExpr("node AS low", "component")
    sizes = nodes.selectExpr("node AS low", "higher AS size")
    joined = lookup_join(edges, min_neighbors, ["low"], ["high"], sizes=sizes)
    return joined.selectExpr("high", "component AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    sizes = nodes.selectExpr("node AS high", "lower AS size")
    return (
        lookup_join(edges, min_neighbors, ["high"], ["low"], sizes=sizes)
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute weighted PageRank over ``source``, ``target``, ``weight`` edges.

    Every node must appear as a source. Returns ``node``, its out-degree as ``links``, and its
    ``rank``. Convergence is checked at each checkpoint: iteration stops when the L1 norm of the
    latest rank update is below ``tolerance``.
    """
    scratch = ScratchSpace(edges.sparkSession)
    edges = scratch.save(edges)
    nodes = edges.groupBy("source").agg(
        count("*").alias("size"), F.sum("weight").alias("total")
    )
    nodes, counts = scratch.save_measured(
        with_salt_counts(nodes, find_hot_keys(nodes, ["source"]))
    )
    uniform_rank = 1 / max(counts["row_count"], 1)

    # Zero-weight self-loops carry each node's salt count and previous rank through an iteration.
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS share", "_salts AS own_salts"
    )
    transitions = scratch.save(
        lookup_join(
            edges, nodes.select("source", "total"), ["source"], ["target"], sizes=nodes
        )
        .selectExpr("source", "target", "weight / total AS share")
        .unionByName(self_loops, allowMissingColumns=True)
    )
    can_broadcast = fits_broadcast(nodes)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        ranks = ranks.select("source", "rank", "_salts")
        if can_broadcast:
            contributions = transitions.join(broadcast(ranks), "source")
        else:
            salted = with_salt_counts(
                transitions, nodes.where("_salts > 1").select("source", "_salts")
            )
            contributions = salted_join(salted, ranks, ["source"], spread_by=["target"])
        return contributions.groupBy(col("target").alias("source")).agg(
            ((1 - damping) * uniform_rank + damping * expr("sum(rank * share)")).alias(
                "rank"
            ),
            expr("max(if(own_salts IS NULL, NULL, rank)) AS earlier"),
            expr("max(own_salts) AS _salts"),
        )

    ranks, delta = nodes.withColumn("rank", lit(uniform_rank)), 1.0
    while delta >= tolerance:
        for _ in range(CHECKPOINT_INTERVAL):
            ranks = update_ranks(ranks)
        ranks, metrics = scratch.save_measured(
            ranks, moved=expr("sum(abs(rank - earlier))")
        )
        delta = metrics["moved"] or 0.0
    return nodes.join(ranks, "source").selectExpr(
        "source AS node", "size AS links", "rank"
    )
