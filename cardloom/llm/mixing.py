"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.frames import pack_rows, unpacked, sanitize_text
from cardloom.operators.joins import lookup_join
from cardloom.operators.running import with_running_total
from cardloom.sources.scratch import ScratchSpace, materialize


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, "place", lit(1), [asc_nulls_last("source")])
    index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` to sample per document, and the values used to compute it.

    ``size`` defaults to the word count; pass a column such as a token count to override it. The
    budget is ``budget_share`` of the total size, allocated to sources by ``weights`` (``source``,
    ``weight``). A source's ``target`` is capped at ``max_repeats`` times its ``source_size``, and
    the excess is redistributed by weight. Its sampling ``rate`` is ``target / source_size``. Each
    document gets ``floor(rate)`` copies, plus one if a normalized hash of its id and text is below
    the fractional part. Results are deterministic across reruns, task retries and partitionings.

    Null is treated as a regular source. Sources with no positive weight or zero size get a rate of
    0. Multiple weights for a source are summed. Duplicate rows all count toward the size and get
    the same number of copies.
    """
    packed = pack_rows(
        docs,
        source=struct("source"),
        size=zeroifnull(word_count("text") if size is None else size).cast("long"),
        draw=xxhash64(lit(seed), "doc_id", sanitize_text("text")),
    )
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(struct("source").alias("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sources = scratch.save(
            packed.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(positive_weights, "source", "left")
            .fillna({"weight": 0.0})
            .withColumn("most", col("source_size") * max_repeats)
        )
        target = least(
            col("weight") * _solve_size_per_weight(sources, budget_share), "most"
        )
        rates = materialize(
            sources.withColumn("target", target).withColumn(
                "rate", zeroifnull(try_divide("target", "source_size"))
            )
        )
    uniform = shiftrightunsigned("draw", 11) / 2**53
    return unpacked(
        lookup_join(packed, rates, ["source"], spread_by=["draw"]),
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=floor("rate") + (uniform < col("rate") % 1).cast("long"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample documents according to ``plan_mix``, adding a 1-based ``copy`` index."""
    size = options.pop("size", None)
    packed = pack_rows(
        docs,
        **{name: col(name) for name in ("doc_id", "text", "source")},
        size=word_count("text") if size is None else size,
    )
    plan = plan_mix(packed, weights, col("size"), **options).where("copies > 0")
    copies = plan.select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return unpacked(copies, copy=col("copy"))


def _solve_size_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the size per unit of weight by water-filling, capping each source at ``most``."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= col("most")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        candidate = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if candidate <= size_per_weight:
            return size_per_weight
        size_per_weight = candidate
