"""Readers for named input tables and complete studies."""

from collections.abc import Callable
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators.joins import HotKeys, join_lookups
from cytotally.schema import SCHEMAS, STUDY_TABLES
from cytotally.sources.store import TableFiles, TableStore
from cytotally.workspace import Measured


def _get_table_files(folder: str, name: str) -> TableFiles:
    return TableFiles(SCHEMAS[name], [f"{folder}/{name}.parquet"])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return _get_table_files(folder, name).read(spark)


class Study:
    """The three tables of a study, which share the join key ``subject_id``. Each is opened lazily."""

    def __init__(self, table_reader: Callable[[str], DataFrame]):
        self._read, self._lock = table_reader, Lock()

    @classmethod
    def of(cls, **tables: DataFrame) -> "Study":
        """Create a study from existing DataFrames."""
        return cls(tables.__getitem__)

    @cached_property
    def projects(self) -> DataFrame:
        """One row per subject, with its project."""
        return self._read("projects")

    @cached_property
    def patients(self) -> DataFrame:
        """One row per subject, with its clinical attributes."""
        return self._read("patients")

    @cached_property
    def treatments(self) -> DataFrame:
        """One row per measured sample, with its cell counts."""
        return self._read("treatments")

    def tables(self) -> dict[str, DataFrame]:
        """Return all three tables, keyed by name."""
        return {name: getattr(self, name) for name in STUDY_TABLES}

    @cached_property
    def _hot_subjects(self) -> HotKeys:
        return HotKeys(self.treatments, ["subject_id"])

    def with_subjects(
        self, samples: DataFrame, *lookups: DataFrame | Measured, how: str = "inner"
    ) -> DataFrame:
        """Join samples from this study to subject lookup tables. Hot keys are detected once per study."""
        with self._lock:
            hot_keys = self._hot_subjects
        return join_lookups(
            samples, *lookups, on="subject_id", how=how, hot_keys=hot_keys
        )

    def flat_samples(self) -> DataFrame:
        """Denormalize the three tables to one row per sample, spreading hot keys across tasks to avoid skew."""
        return self.with_subjects(self.treatments, self.patients, self.projects)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the temporary views ``projects``, ``patients``, ``treatments`` and ``flat_samples``."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
        # Planning the join may trigger a scan for hot keys, so only register this view when the statement uses it.
        if "flat_samples" in statement.lower():
            self.flat_samples().createOrReplaceTempView("flat_samples")
        return self.treatments.sparkSession.sql(statement)


def locate_study_tables(spark: SparkSession, location: str) -> dict[str, TableFiles]:
    """Locate the files of the three study tables in a table store or a folder of ``<table>.parquet`` inputs."""
    store = TableStore(spark, location)
    if store.is_complete:
        return {name: store.tables[name] for name in STUDY_TABLES}
    return {name: _get_table_files(store.location, name) for name in STUDY_TABLES}


def open_study(spark: SparkSession, location: str) -> Study:
    """Open a study from a table store or a folder of ``<table>.parquet`` inputs."""
    table_files = locate_study_tables(spark, location)
    return Study(lambda name: table_files[name].read(spark))
