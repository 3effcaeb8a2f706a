"""Impact analysis: preview the changes from a new delivery or a batch of set corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    flatten,
    isnull,
    lit,
    sort_array,
    when,
    zip_with,
)

from cardloom.changes.set_feed import get_latest_set_records
from cardloom.functions.nested import differing_fields
from cardloom.model.catalog import Catalog
from cardloom.model.eras import release_period
from cardloom.operators.joins import earliest_id, explode_join
from cardloom.operators.rules import KEPT
from cardloom.sources.schemas import FACE_FIELDS


def delivery_diff(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify incoming cards as added, changed or unchanged, and list the changed face fields.

    Both inputs have one row of ``faces`` per ``card_key``. Faces are compared by position.
    """
    faces = coalesce("faces", array())
    # A delivery is usually far smaller than the catalog, so filter to the incoming keys first.
    existing = current.join(incoming.select("card_key"), "card_key", "left_semi")
    joined = incoming.select("card_key", faces.alias("new")).join(
        existing.select("card_key", faces.alias("old")), "card_key", "left"
    )
    face_diffs = zip_with(
        "old", "new", lambda old, new: differing_fields(old, new, FACE_FIELDS)
    )
    changed_fields = coalesce(sort_array(array_distinct(flatten(face_diffs))), array())
    is_changed = expr("size(changed_fields) > 0 OR size(old) <> size(new)")
    status = (
        when(isnull("old"), "added").when(is_changed, "changed").otherwise("unchanged")
    )
    return joined.withColumn("changed_fields", changed_fields).select(
        "card_key", status.alias("status"), "changed_fields"
    )


def first_printing_restatement(catalog: Catalog, set_feed: DataFrame) -> DataFrame:
    """Return cards whose first printing is changed by the set feed, with an era change flag.

    Each set row holds its old and new release date, so one pass over the printings finds both the
    old and the new first printing.
    """
    corrections = get_latest_set_records(set_feed).select(
        "id",
        lit(True).alias("is_corrected"),
        when(col("verdict") == KEPT, col("release_date")).alias("corrected_date"),
    )
    release_dates = (
        catalog.sets.select("id", "release_date")
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("max(release_date) AS before"),
            expr(
                "if(bool_or(is_corrected), max(corrected_date), max(release_date)) AS after"
            ),
        )
    )
    cards = catalog.designs.select("card_key", "printings")
    era_changed = release_period("year(old_date)") != release_period("year(new_date)")
    return (
        explode_join(cards, ["card_key"], "printings", release_dates, on="id")
        .groupBy("card_key")
        .agg(
            earliest_id("id", "before", "position").alias("old_set"),
            F.min("before").alias("old_date"),
            earliest_id("id", "after", "position").alias("new_set"),
            F.min("after").alias("new_date"),
        )
        .where("old_set IS DISTINCT FROM new_set OR old_date IS DISTINCT FROM new_date")
        .withColumn("era_changed", era_changed)
    )
