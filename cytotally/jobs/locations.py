"""Resolve file and store locations for jobs, defaulting to scratch paths."""

from pyspark.sql import SparkSession

from cytotally.plans.delivery import Delivery
from cytotally.sources.csv_exports import ExportFolder
from cytotally.sources.deliveries import restore_deliveries
from cytotally.sources.store import TableStore
from cytotally.sources.tables import locate_study_tables, read_table
from cytotally.workspace import make_scratch_path


def restore_delivered_files(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Restore the deliveries archived in ``count_files`` to a new folder of CSV files."""
    return restore_deliveries(
        read_table(spark, data_dir, "count_files"), make_scratch_path(spark, "exports")
    )


def open_store(spark: SparkSession, location: str | None) -> TableStore:
    """Open the store at ``location``, defaulting to a new store in the shared scratch directory."""
    return TableStore(spark, location or make_scratch_path(spark, "store"))


def load_store_from_deliveries(
    spark: SparkSession, data_dir: str, location: str | None
) -> TableStore:
    """Open a store and load the delivered files. If no file is valid, an empty load is allowed only for a new store."""
    store = open_store(spark, location)
    Delivery(restore_delivered_files(spark, data_dir)).load(
        store, allow_empty=not store.is_complete
    )
    return store


def open_store_for_update(
    spark: SparkSession, data_dir: str, location: str | None
) -> TableStore:
    """Open a store. If it is uninitialized, seed it with the study tables in ``data_dir`` without copying them."""
    store = open_store(spark, location)
    if not store.is_complete:
        store.adopt(locate_study_tables(spark, data_dir))
    return store
