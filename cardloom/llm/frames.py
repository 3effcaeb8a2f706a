"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from cardloom.llm.arrays import iter_slices
from cardloom.operators.aggregates import alias_columns

BATCH_BYTES = 2**19


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow array function to a text or list column in batches to bound memory use."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, batch_size))

    return process_batches(values)


def document_key(docs: DataFrame) -> Column:
    """Build a key to identify and sort documents: ``doc_id`` (nulls first), then a ``text`` hash.

    The key is never null, so it is a safe join key even when ids are missing or shared by different
    texts. It is cast to the exact type it has when read back from storage, so a join to a saved key
    preserves partitioning.
    """
    key = struct("doc_id", xxhash64(coalesce("text", lit(""))))
    return key.cast(f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>")


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input into a ``row`` struct and add working columns, avoiding name collisions."""
    return rows.select(struct("*").alias("row"), *alias_columns(columns))


def unpacked(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding result columns or replacing those with the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it repeatedly or inside a lambda."""
    return transform(array(value), func)[0]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``limit`` ids sampled by hash.

    Null ids and labels are dropped, and an id with multiple labels takes the maximum. The limit
    keeps the sample small enough to broadcast, which avoids shuffling the text.
    """
    sampled_labels = (
        labels.select("doc_id", (col(label_col).cast("int") > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
