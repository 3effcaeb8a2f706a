"""Entry points that run each audit against the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.audits import raw_data
from cardloom.model.catalog import SourceCatalog
from cardloom.model.specs import STAGING
from cardloom.model.staging import build_staging_tables
from cardloom.operators import quality
from cardloom.operators.conform import TableSpec
from cardloom.session import create_report_df
from cardloom.sources import files
from cardloom.sources.archives import verify_checksums
from cardloom.sources.tables import read_table, table_path

# The schema each table of set records would have if it needed no type conversion.
TYPED_SET_TABLE_SPECS = dict.fromkeys(
    ("raw_sets", "set_feed", "set_history"),
    TableSpec(
        {
            "code": "string",
            "name": "string",
            "release_date": "date",
            "total_set_size": "bigint",
            "is_online_only": "boolean",
            "feed_id": "bigint",
        }
    ),
)


def _load_staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    catalog = SourceCatalog.read(spark, data_dir)
    return build_staging_tables(catalog.kept_cards, catalog.kept_sets)


def verify_archive_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each archive's SHA-256 digest against its checksum file."""
    checksum_results = verify_checksums(read_table(spark, data_dir, "source_archives"))
    return checksum_results.select(
        "archive_id", "expected_sha256", "actual_sha256", "status"
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the stored set tables and their fully typed schemas."""
    paths = {name: table_path(data_dir, name) for name in TYPED_SET_TABLE_SPECS}
    stored_tables = {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if files.exists(spark, path)
    }
    findings = quality.check_schema(stored_tables, TYPED_SET_TABLE_SPECS)
    return create_report_df(spark, findings, quality.SCHEMA_FINDING.ddl)


def check_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and empty values in each key column of the staging tables."""
    return quality.check_not_null(_load_staging_tables(spark, data_dir), STAGING)


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the staging tables, such as card ID collisions."""
    return quality.check_unique(_load_staging_tables(spark, data_dir), STAGING)


def scope_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards that match each scope rule, per source file."""
    return raw_data.scope_rule_hits(read_table(spark, data_dir, "raw_cards"))


def card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's ID and the number of cards that share it."""
    return raw_data.card_ids(read_table(spark, data_dir, "raw_cards"))


def front_face_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card-level fields that differ between the faces of a card."""
    return raw_data.front_face_consistency(read_table(spark, data_dir, "raw_cards"))


def unresolved_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report set codes that do not resolve to an in-scope set with a release date."""
    return raw_data.unresolved_printings(SourceCatalog.read(spark, data_dir))


def set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of in-scope cards to published size for each in-scope set."""
    return raw_data.set_coverage(SourceCatalog.read(spark, data_dir))


def archives_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive URLs that need to be downloaded again."""
    return raw_data.archives_to_refetch(read_table(spark, data_dir, "source_archives"))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields in the card change feed that are not in the declared schema."""
    return raw_data.unknown_field_report(read_table(spark, data_dir, "card_feed"))
