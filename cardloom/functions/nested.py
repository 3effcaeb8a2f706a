"""Column expressions for arrays, maps and arrays of structs.

Nulls never match, so the predicates return false instead of null. The ``any_*`` predicates take one
field of an array of child structs, such as ``F.col("faces.layout")``: selecting the field outside
the lambda enables nested schema pruning, so Spark reads only that field from Parquet.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    sort_array,
    transform,
    try_element_at,
    when,
)


def is_true(flag: Column) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def any_child_flag(flags: Column) -> Column:
    """Return whether any child's flag is true."""
    return is_true(array_contains(flags, True))


def any_child_in(values: Column, targets: Collection[str]) -> Column:
    """Return whether any value is in ``targets``, ignoring case."""
    lowercase_targets = [target.lower() for target in targets]
    return is_true(exists(values, lambda value: lower(value).isin(lowercase_targets)))


def any_child_overlaps(arrays: Column, targets: Collection[str]) -> Column:
    """Return whether any child's array contains one of ``targets``, ignoring case."""
    return is_true(exists(arrays, lambda values: any_child_in(values, targets)))


def any_map_entry(
    maps: Column, keys: Collection[str], values: Collection[str]
) -> Column:
    """Return whether any child maps one of ``keys`` (any case) to one of ``values`` (exact)."""
    lowercase_keys = [key.lower() for key in keys]

    def entry_matches(entry: Column) -> Column:
        return entry["value"].isin(list(values)) & lower(entry["key"]).isin(
            lowercase_keys
        )

    def has_match(map_col: Column) -> Column:
        # Fast path: a direct lookup of one lowercase key resolves most maps without copying them.
        direct_match = try_element_at(
            map_col, lit(next(iter(lowercase_keys), None))
        ).isin(list(values))
        return direct_match | exists(map_entries(map_col), entry_matches)

    return is_true(exists(maps, has_match))


def sole_member_in(arrays: Column, targets: Collection[str]) -> Column:
    """Return whether any child's array has exactly one element, and it is in ``targets``."""

    def is_matching_singleton(values: Column) -> Column:
        return (array_size(values) == 1) & get(values, 0).isin(list(targets))

    return is_true(exists(arrays, is_matching_singleton))


def array_count(values: Column) -> Column:
    """Return the size of an array, or 0 for null."""
    return coalesce(array_size(values), lit(0)).cast("bigint")


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return flatten(array_compact(arrays))


def distinct_tags(tags: Column) -> Column:
    """Deduplicate tags, treating a null tag as the empty string and a null array as empty."""
    filled = transform(tags, lambda tag: coalesce(tag, lit("")))
    return coalesce(array_distinct(filled), array())


def prefix_tags(tags: Column, prefix: str) -> Column:
    """Prefix each tag, so that different tag types can share an array without collisions."""
    return transform(tags, lambda tag: concat(lit(prefix), tag))


def add_rollup_tag(tags: Column) -> Column:
    """Append a null to non-null tags, so grouping by the exploded array also gives a total row."""
    return concat(coalesce(tags, array()), array(lit(None)))


def multi_hot(values: Column, labels: Mapping[str, str]) -> dict[str, Column]:
    """Multi-hot encode an array as one named boolean column per label, using exact matches."""
    return {
        name: is_true(array_contains(values, label)) for name, label in labels.items()
    }


def flags_to_labels(flags: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose flag is true."""
    return array_compact(array(*(when(flag, label) for label, flag in flags.items())))


def count_true_flags(flags: Iterable[Column]) -> Column:
    """Count the flags that are true."""
    return reduce(operator.add, (flag.cast("bigint") for flag in flags))


def keys_with_value(map_col: Column, values: Collection[str]) -> Column:
    """Return the map keys whose value exactly matches one of ``values``."""
    return map_keys(map_filter(map_col, lambda _, value: value.isin(list(values))))


def count_map_values(map_col: Column, values: Collection[str]) -> Column:
    """Count the map entries whose value exactly matches one of ``values``."""
    return array_count(
        F.filter(map_values(map_col), lambda value: value.isin(list(values)))
    )


def map_key_flags(
    map_col: Column, keys: Mapping[str, str], values: Collection[str]
) -> dict[str, Column]:
    """Return one named flag per key (case-sensitive), true if its map value is in ``values``."""
    return {
        name: is_true(try_element_at(map_col, lit(key)).isin(list(values)))
        for name, key in keys.items()
    }


def sorted_entries(map_col: Column) -> Column:
    """Convert a map to an array of entries sorted by key, since Spark cannot compare maps."""
    return sort_array(map_entries(map_col))


def differing_fields(
    left: Column, right: Column, field_types: Mapping[str, str]
) -> Column:
    """Return the names of the fields in ``field_types`` that differ between two structs.

    The comparison is null-safe and ignores the order of map entries.
    """

    def normalize_field(record: Column, name: str) -> Column:
        return (
            sorted_entries(record[name])
            if field_types[name].startswith("map<")
            else record[name]
        )

    return flags_to_labels(
        {
            name: ~normalize_field(left, name).eqNullSafe(normalize_field(right, name))
            for name in field_types
        }
    )
