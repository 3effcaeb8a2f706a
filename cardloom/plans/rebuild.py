"""Full rebuild pipeline. A failing stage raises, so downstream stages do not run."""

from pyspark.sql import DataFrame

from cardloom.plans.extract import (
    extract_raw_cards,
    extract_raw_sets,
    extract,
    read_raw_documents,
)
from cardloom.plans.lake import Lake
from cardloom.plans.publish import publish
from cardloom.plans.scope_filter import filter_scope
from cardloom.plans.staging import build_staging
from cardloom.plans.warehouse import build_warehouse


def filter_delivery(lake: Lake) -> DataFrame:
    """Apply the scope filter to the latest version of each card and set in the raw layer."""
    documents = read_raw_documents(lake)
    return filter_scope(lake, extract_raw_cards(documents), extract_raw_sets(documents))


# Post-extraction stages. Each reads only the persisted output of the previous stage.
STAGES = {
    "filter": filter_delivery,
    "staging": build_staging,
    "warehouse": build_warehouse,
    "publish": publish,
}


def rebuild(lake: Lake, archives: DataFrame) -> None:
    """Rebuild every layer, from the downloaded archives to the published views."""
    extract(lake, archives)
    resume(lake, "filter")


def resume(lake: Lake, stage: str) -> None:
    """Run ``stage`` and all downstream stages, overwriting any output of an interrupted run."""
    stage_names = list(STAGES)
    for name in stage_names[stage_names.index(stage) :]:
        STAGES[name](lake)
