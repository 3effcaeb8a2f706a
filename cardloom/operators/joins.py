"""Skew-resistant joins that keep partitions balanced in the presence of hot keys."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

# Only the hottest keys are salted, which bounds the size of the salt count broadcast. Any other
# key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
MIN_ROWS_PER_SALT = 128


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimate)) <= threshold


def salt_count(spark: SparkSession) -> int:
    """Return the maximum number of salts per key, which is the shuffle partition count."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def hash_salt(columns: Sequence[str], num_salts: Column) -> Column:
    """Derive a salt by hashing ``columns``, so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once for every value that ``hash_salt`` can return."""
    return explode(sequence(lit(0), num_salts.cast("int") - 1))


def find_hot_keys(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hot keys, each with a salt count (``_salts``) proportional to its ``size``."""
    hot_keys = (
        sizes.select(*on, "size")
        .where(col("size") > MIN_ROWS_PER_SALT)
        .orderBy(desc("size"), *on)
        .limit(MAX_HOT_KEYS)
    )
    rows_per_partition = F.sum("size").over(Window.partitionBy()) / salt_count(
        sizes.sparkSession
    )
    num_salts = ceil(col("size") / greatest(rows_per_partition, lit(MIN_ROWS_PER_SALT)))
    return hot_keys.select(*on, num_salts.alias("_salts"))


def with_salt_counts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add each key's ``_salts`` from the output of ``find_hot_keys``, defaulting to 1."""
    return df.join(broadcast(hot_keys), hot_keys.columns[:-1], "left").fillna(
        {"_salts": 1}
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join two tables that have ``_salts`` by salting the facts and replicating the lookup.

    Facts with a null join key never match, so they can take any salt.
    """
    has_null_key = reduce(or_, (col(name).isNull() for name in on))
    num_salts = when(has_null_key, 2**31 - 1).otherwise(col("_salts"))
    salted_facts = facts.withColumn("_salt", hash_salt(spread_by, num_salts))
    replicated_lookup = lookup.withColumn("_salt", explode_salts(col("_salts"))).drop(
        "_salts"
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a smaller lookup table; ``how`` must be inner, left, semi or anti.

    The lookup is broadcast if it fits the threshold. Otherwise fact rows are counted per key,
    unless ``sizes`` already provides the counts as ``size``. Hot keys are salted on ``spread_by``
    across a proportional share of the shuffle partitions, and only their lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    if sizes is None:
        sizes = facts.groupBy(*on).agg(count("*").alias("size")).dropna()
    hot_keys = find_hot_keys(sizes, on)
    joined = salted_join(
        with_salt_counts(facts, hot_keys),
        with_salt_counts(lookup, hot_keys),
        on,
        spread_by,
        how,
    )
    return joined.drop("_salts")


def join_and_sort(
    df: DataFrame, details: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left join ``details``, which must have one row per key, and sort the result by key.

    The join reuses the sort's range shuffle, whereas a separate join and sort would shuffle twice.
    Key matching is null-safe, and unmatched rows get nulls.
    """
    packed = details.select(
        *key_cols, struct(*details.drop(*key_cols).columns).alias("_details")
    )
    matched_details = first("_details", ignorenulls=True).over(
        Window.partitionBy(*key_cols)
    )
    return (
        df.unionByName(packed, allowMissingColumns=True)
        .repartitionByRange(*key_cols)
        .withColumn("_found", matched_details)
        .where(isnull("_details"))
        .sortWithinPartitions(*key_cols)
        .select(*df.columns, "_found.*")
    )


def explode_join(
    df: DataFrame, key_cols: Sequence[str], ids_col: str, lookup: DataFrame, on: str
) -> DataFrame:
    """Explode ``ids_col`` with each element's ``position`` and inner join to the lookup's ``on``."""
    exploded = df.select("*", posexplode(ids_col).alias("position", on)).drop(ids_col)
    return lookup_join(exploded, lookup, [on], spread_by=key_cols)


def with_earliest_related(
    df: DataFrame,
    key_cols: Sequence[str],
    ids_col: str,
    dates: DataFrame,
    on: str,
    date: str,
) -> DataFrame:
    """Add the earliest-dated id in each row's ``ids_col`` array, as columns ``on`` and ``date``.

    ``key_cols`` uniquely identify a row, and ``dates`` has the columns ``on`` and ``date``. Ties are
    broken by array position. Non-key columns are shuffled only with the row's first id, so the
    input is scanned once and no self-join is needed.
    """
    payload_cols = [name for name in df.columns if name not in key_cols]
    exploded = df.select(
        "*", posexplode_outer(ids_col).alias("_position", on)
    ).selectExpr(
        *key_cols,
        *(f"if(_position > 0, NULL, `{name}`) AS `{name}`" for name in payload_cols),
        "_position",
        on,
    )
    non_null_dates = dates.select(on, date).where(col(date).isNotNull())
    return (
        lookup_join(exploded, non_null_dates, [on], spread_by=key_cols, how="left")
        .groupBy(*key_cols)
        .agg(
            *map(_any_non_null, payload_cols),
            earliest_id(on, date, "_position").alias(on),
            F.min(date).alias(date),
        )
    )


@cache
def _any_non_null(name: str) -> Column:
    return expr(f"any_value(`{name}`, true) AS `{name}`")


def earliest_id(id_col: str, date: str, position_col: str) -> Column:
    """Aggregate to the id with the earliest date, then lowest position; null if all dates are null."""
    return expr(
        f"min_by({id_col}, if({date} IS NULL, NULL, struct({date}, {position_col})))"
    )


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a single-row aggregate's columns to every row, using a scalar subquery instead of a join."""
    packed = df.withColumn("_totals", totals.select(struct(*totals.columns)).scalar())
    return packed.select(*df.columns, "_totals.*")
