"""Profile a saved warehouse to reveal missing values, defaults, outliers and skew that previews hide."""

from pyspark.sql import DataFrame

from cardloom.model.specs import WAREHOUSE
from cardloom.operators.profiling import profile_columns
from cardloom.plans.lake import Lake
from cardloom.sources.sinks import save_table


def profile(lake: Lake) -> DataFrame:
    """Profile every warehouse column and overwrite the saved profile with the result."""
    store = lake.tables("warehouse")
    store.require(WAREHOUSE)
    tables = {
        name: store.read(name).select(*spec.columns) for name, spec in WAREHOUSE.items()
    }
    profile_df = profile_columns(tables).repartition(1)
    path = lake.path("profiles", "warehouse")
    return save_table(
        profile_df.sortWithinPartitions("table_name", "column_name"), path
    )
