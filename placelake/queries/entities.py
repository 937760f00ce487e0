"""Jobs that load, export and audit the dataset snapshots."""

from pyspark.sql import DataFrame, SparkSession

from placelake import schemas
from placelake.operators import extracts, specification
from placelake.operators.editions import current_rows, latest_editions
from placelake.plans import dataset_load
from placelake.reports import changes, identity, loads, publishers
from placelake.runtime import create_scratch_folder
from placelake.sinks.pipe_csv import write_edition_extracts
from placelake.sinks.target import Target
from placelake.sources.parquet import read_snapshots, read_table
from placelake.sources.pipe_csv import scan_pipe_csv


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_entity")


def _read_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spec_dataset")


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset and return the served entity table."""
    target = Target.scratch(spark)
    dataset_load.load_datasets(
        read_snapshots(spark, data_dir), _read_specification(spark, data_dir), target
    )
    return target.entity.read()


def load_retired_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset's retired ids and return the served table."""
    target = Target.scratch(spark)
    dataset_load.load_retired_entities(
        read_snapshots(spark, data_dir), _read_specification(spark, data_dir), target
    )
    return target.old_entity.read()


def export_entity_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each edition's entities as an extract and read all extracts back."""
    entities_df = extracts.extract_entity(
        extracts.filter_exportable(_read_entities(spark, data_dir))
    )
    root = write_edition_extracts(
        entities_df, create_scratch_folder(spark, "extracts"), "entity"
    )
    exported_df = scan_pipe_csv(spark, root, schemas.ENTITY.names, by_edition=True)
    return exported_df.withColumn("entity", exported_df["entity"].cast("long"))


def export_retired_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each edition's retired ids as an extract and read all extracts back."""
    df = extracts.extract_old_entity(
        extracts.filter_exportable(read_table(spark, data_dir, "snapshot_old_entity"))
    )
    root = write_edition_extracts(
        df, create_scratch_folder(spark, "extracts"), "old_entity"
    )
    return scan_pipe_csv(spark, root, schemas.OLD_ENTITY.names, by_edition=True)


def current_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's own entities from its latest edition, with missing values normalised to null."""
    return extracts.extract_entity(current_rows(_read_entities(spark, data_dir)))


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-edition rows whose dataset is withdrawn or unknown, as a dry run of pruning."""
    df = extracts.extract_entity(latest_editions(_read_entities(spark, data_dir)))
    return specification.stale_entities(
        df, _read_specification(spark, data_dir)
    ).select("snapshot", "entity", "dataset")


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in each row that would cause a load to fail."""
    return loads.conformance_report(_read_entities(spark, data_dir))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, deleted, inserted and repaired when loading each edition."""
    return loads.load_row_counts(
        read_snapshots(spark, data_dir), _read_specification(spark, data_dir)
    )


def dropped_foreign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that a load drops because their dataset does not match their snapshot."""
    return loads.dropped_foreign_rows(
        _read_entities(spark, data_dir), _read_specification(spark, data_dir)
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and cardinality for each edition and column."""
    return loads.column_completeness(_read_entities(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entities added, removed and changed in each new edition."""
    return changes.snapshot_changes(_read_entities(spark, data_dir))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every entity."""
    return changes.entity_history(_read_entities(spark, data_dir))


def retirement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are retired but still present, were removed without being retired, or were reinstated."""
    return changes.retirement_audit(read_snapshots(spark, data_dir))


def entity_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are used by multiple datasets or fall outside their dataset's id range."""
    return identity.entity_id_conflicts(
        _read_entities(spark, data_dir), read_table(spark, data_dir, "cat_dataset")
    )


def lookup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each entity's publisher key resolves to its own id in the lookup table."""
    return identity.lookup_reconciliation(
        _read_entities(spark, data_dir), read_table(spark, data_dir, "cat_lookup")
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired id to its final redirect target."""
    return identity.resolve_redirects(read_snapshots(spark, data_dir))


def entity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same entity."""
    retired_df = read_table(spark, data_dir, "snapshot_old_entity")
    return identity.entity_identity_groups(
        retired_df, read_table(spark, data_dir, "cat_lookup")
    )


def suggest_missing_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a publisher for each geolocated entity that lacks one, and for a holdout sample of the others."""
    return publishers.suggest_missing_publishers(_read_entities(spark, data_dir))
