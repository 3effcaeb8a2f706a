"""Sampling with replacement at multiple sample sizes, from a population of any size.

Duplicate rows are collapsed into one weighted row, and the distinct rows are hashed into strata
that each fit in a task. All tasks of a replicate derive the same allocation of draws to strata from
a shared seed. Each task samples its own stratum, and Spark adds up the partial sums. Each sample
extends the next smaller one, so a replicate costs no more than its largest sample.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.operators.joins import salt_count
from cardloom.sources.scratch import ScratchSpace

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRATUM_ROWS = 2**16
REPLICATES_PER_TASK = 200
_DRAWS_PER_BATCH = 2**16


def resampled_sums(
    population: DataFrame,
    sizes: Sequence[int],
    replicates: int,
    seed: int = 0,
    stratum_rows: int = STRATUM_ROWS,
) -> DataFrame:
    """Sum every column over a random sample, for each ``replicate`` and sample ``size``.

    Columns must be numeric or boolean, and nulls count as zero. The result depends on the data and
    the arguments, but not on row order or partitioning. An empty population returns no rows.
    """
    names, sizes = population.columns, np.unique(np.array(sizes, np.int64))
    values_df = population.select(
        *(zeroifnull(col(name).cast("double")) for name in names)
    )
    weighted_df, metrics = ScratchSpace(population.sparkSession).save_measured(
        values_df.toDF(*names).groupBy(*names).agg(count("*").alias("_weight"))
    )
    num_strata = max(math.ceil(metrics["row_count"] / stratum_rows), 1)
    strata_df = weighted_df.groupBy(
        pmod(xxhash64(*names), lit(num_strata)).alias("stratum")
    ).agg(
        F.sum("_weight").alias("weight"),
        flatten(sort_array(collect_list(array("_weight", *names)))).alias("rows"),
    )
    weights = np.zeros(num_strata)
    for stratum, weight in strata_df.select("stratum", "weight").collect():
        weights[stratum] = weight

    def sample_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stratum, rows, first_replicate in (
            task for batch in batches for task in zip(*batch.columns)
        ):
            table = rows.values.to_numpy().reshape(-1, len(names) + 1)
            replicate_ids = np.arange(replicates)[first_replicate.as_py() :][
                :REPLICATES_PER_TASK
            ]
            shared_rng = np.random.default_rng([seed, replicate_ids[0], 0])
            stratum_rng = np.random.default_rng(
                [seed, replicate_ids[0], 1 + stratum.as_py()]
            )
            sums = np.zeros((len(replicate_ids), len(names)))
            for size, increment in zip(sizes, np.diff(sizes, prepend=0)):
                draws = shared_rng.multinomial(
                    increment, weights / weights.sum(), len(replicate_ids)
                )
                sums = sums + _sample_sums(
                    stratum_rng, table, draws[:, stratum.as_py()]
                )
                columns = [replicate_ids, np.full(len(replicate_ids), size), *sums.T]
                yield pa.record_batch(columns, ["replicate", "size", *names])

    replicate_offsets = sequence(lit(0), lit(replicates - 1), lit(REPLICATES_PER_TASK))
    schema = ", ".join(
        ["replicate long, size long", *(f"`{name}` double" for name in names)]
    )
    partial_sums_df = (
        strata_df.select("stratum", "rows", explode(replicate_offsets).alias("first"))
        .repartition(salt_count(population.sparkSession), "stratum", "first")
        .mapInArrow(sample_strata, schema)
    )
    if num_strata == 1:
        return partial_sums_df
    return partial_sums_df.groupBy("replicate", "size").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def _sample_sums(
    rng: np.random.Generator, table: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sum a weighted sample of rows for each size in ``draws``. Column 0 holds the weights."""
    weights, values = table[:, 0], table[:, 1:]
    batch_size = max(_DRAWS_PER_BATCH // np.clip(draws.max(), 1, len(table)), 1)
    cum_weights, sums = np.cumsum(weights), []
    for batch_draws in np.split(draws, range(batch_size, len(draws), batch_size)):
        # With more draws than rows, it is cheaper to sample a multinomial count per row.
        if batch_draws.max() > len(table):
            sums.append(
                rng.multinomial(batch_draws, weights / cum_weights[-1]) @ values
            )
        else:
            sampled = values[
                cum_weights.searchsorted(
                    rng.integers(cum_weights[-1], size=batch_draws.sum() + 1), "right"
                )
            ]
            totals = np.add.reduceat(sampled, np.append(0, np.cumsum(batch_draws)))[:-1]
            sums.append(totals * (batch_draws > 0)[:, None])
    return np.vstack(sums)


def count_at_least(values_desc: Column, threshold: Column, max_length: int) -> Column:
    """Count the values >= ``threshold`` by binary search.

    The array must be sorted in descending order and have at most ``max_length`` elements.
    """

    def search_step(acc: Column, step: Column) -> Column:
        meets_threshold = get(values_desc, acc + step - 1) >= threshold
        return when(meets_threshold, acc + step).otherwise(acc)

    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return aggregate(lit(steps), lit(0), search_step)
