"""A store of Parquet tables with atomic multi-table commits.

Each write goes to new folders under ``data/``. A numbered manifest under ``commits/``, written last, lists the folders
that make up every table. Readers use the latest manifest, so a failed or rejected load is never visible, and nothing
is overwritten or deleted. The store assumes a single writer; a concurrent writer fails on commit.

Updates are merge-on-read: a table's updated and deleted rows are stored in one revisions folder, which overrides the
base rows by key. Commits compact revisions and small folders as needed, so reads and commits stay fast.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from cytotally.operators.sifting import split_by_bloom_filter
from cytotally.session import run_concurrently
from cytotally.sources.files import Folder, literal_path
from cytotally.workspace import create_local_table

Tables = Mapping[str, DataFrame]

# Once a table has this many folders, the next append compacts the smallest half of them into its new folder.
MAX_FOLDERS = 48
# Revisions are compacted into the base table once they exceed this fraction of its size and are big enough to slow reads.
_MAX_REVISED_FRACTION = 0.25
_FEW_REVISED_BYTES = 2**20


@dataclass(frozen=True)
class TableFiles:
    """A table's base Parquet ``paths`` and an optional ``revisions`` folder that overrides their rows by ``key``."""

    schema: StructType
    paths: Sequence[str]
    key: str | None = None
    revisions: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its revisions applied."""
        if self.revisions is None:
            return self.read_unrevised(spark)
        return self.revised(spark, self.read_revisions(spark))

    def read_sifted(
        self, spark: SparkSession, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Read the table split in two by a Bloom filter. The first part includes all rows revised or matching ``keys``.

        The remaining rows are read without a shuffle, regardless of the size of the revisions.
        """
        if self.revisions is None:
            return split_by_bloom_filter(self.read_unrevised(spark), keys)
        revisions = self.read_revisions(spark)
        candidates, unmatched = split_by_bloom_filter(
            self.read_unrevised(spark), keys.unionByName(revisions.select(self.key))
        )
        return self._apply(revisions, candidates), unmatched

    def read_unrevised(self, spark: SparkSession) -> DataFrame:
        """Read the base rows without applying revisions."""
        return spark.read.schema(self.schema).parquet(*map(literal_path, self.paths))

    def read_revisions(self, spark: SparkSession) -> DataFrame:
        """Read the revisions: an updated row or a tombstone (``removed``) for each revised key."""
        schema = StructType([*self.schema, StructField("removed", BooleanType())])
        return spark.read.schema(schema).parquet(literal_path(self.revisions))

    def revised(self, spark: SparkSession, revisions: DataFrame) -> DataFrame:
        """Read the base rows and apply the given revisions."""
        return self._apply(revisions, self.read_unrevised(spark))

    def _apply(self, revisions: DataFrame, rows: DataFrame) -> DataFrame:
        unchanged = rows.join(revisions, self.key, "anti").select(*self.schema.names)
        return unchanged.unionByName(revisions.filter("NOT removed").drop("removed"))


@dataclass(frozen=True)
class Revision:
    """Updated ``rows`` of a table and the keys to delete (``removed``). Deleted keys are never reused."""

    key: str
    rows: DataFrame
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Changes:
    """The changes in one commit: tables to replace, rows to append and revisions to apply.

    ``next_ids`` holds the next id to assign in each table, which saves the next writer a scan.
    """

    replace: Tables = field(default_factory=dict)
    append: Tables = field(default_factory=dict)
    revise: Mapping[str, Revision] = field(default_factory=dict)
    next_ids: Mapping[str, int] = field(default_factory=dict)


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _find_latest_version(root: Folder) -> int:
    """Find the latest commit by exponential search. Versions are contiguous, so even a long history needs few probes."""
    upper_bound = 1
    while root.has(_get_commit_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not root.has(_get_commit_path(version)),
    )


class TableStore:
    """The tables at ``location``, as of the latest commit found on opening or made through this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.uri
        self.version = _find_latest_version(self._root)
        self.tables: dict[str, TableFiles] = {}
        self.applied: dict[str, int] = {}
        self._next_ids: dict[str, int] = {}
        if self.version:
            manifest = json.loads(self._root.read_text(_get_commit_path(self.version)))
            self.tables = {
                name: self._from_entry(entry)
                for name, entry in manifest["tables"].items()
            }
            self.applied = manifest["applied"]
            self._next_ids = manifest.get("next_ids", {})

    @property
    def is_complete(self) -> bool:
        """Whether at least one load has been committed."""
        return self.version > 0

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether a commit has recorded ``source`` at this sequence number or a later one."""
        return self.applied.get(source, -1) >= sequence

    def folders(self, name: str) -> Sequence[str]:
        """Return the folders that make up a table, or an empty list if it has never been written."""
        files = self.tables.get(name)
        return (
            [path for path in (*files.paths, files.revisions) if path] if files else []
        )

    def next_id(self, name: str, key: str) -> int:
        """Return one more than the highest id ever stored in the table's ``key`` column, or 1 if there is none."""
        if name in self._next_ids or name not in self.tables:
            return self._next_ids.get(name, 1)
        return (
            self.tables[name]
            .read_unrevised(self.spark)
            .select(coalesce(F.max(key), lit(0)) + 1)
            .first()[0]
        )

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table with its stored schema. A missing table is read as empty if given an ``if_absent`` schema."""
        if name in self.tables:
            return self.tables[name].read(self.spark)
        if if_absent is None:
            raise LookupError(f"{self.location} holds no finished table named {name}")
        return create_local_table(self.spark, [], if_absent)

    def rebuild(
        self,
        tables: Tables,
        applied: Mapping[str, int] | None = None,
        audit: Callable[[Tables], None] | None = None,
    ) -> None:
        """Replace the entire contents of the store with ``tables``.

        ``audit`` receives the tables after they are written but before they are published, and can raise to reject them.
        """
        staged_tables = self._write_all(tables)
        if audit:
            audit(
                {name: files.read(self.spark) for name, files in staged_tables.items()}
            )
        self._publish(staged_tables, applied or {}, {})

    def adopt(self, tables: Mapping[str, TableFiles]) -> None:
        """Like :meth:`rebuild`, but register existing tables. Their files are not copied and must remain in place."""
        self._publish(tables, {}, {})

    def commit(
        self, changes: Changes, applied: Mapping[str, int] | None = None
    ) -> None:
        """Commit ``changes``, leaving other tables as they are. ``applied`` records the input to detect replays."""
        writes = {
            name: partial(self._write, name, rows)
            for name, rows in changes.replace.items()
        }
        for name in {**changes.append, **changes.revise}:
            writes[name] = partial(
                self._update, name, changes.revise.get(name), changes.append.get(name)
            )
        tables = self.tables | dict(
            zip(writes, run_concurrently(self.spark, *writes.values()))
        )
        tables_with_new_rows = {**changes.replace, **changes.append}
        next_ids = {
            name: next_id
            for name, next_id in self._next_ids.items()
            if name not in tables_with_new_rows
        }
        self._publish(
            tables,
            {**self.applied, **(applied or {})},
            {**next_ids, **changes.next_ids},
        )

    def compact(self) -> None:
        """Rewrite each table fragmented by appends and merges into a single folder."""
        fragmented_tables = {
            name: self.read(name).hint("rebalance")
            for name in self.tables
            if len(self.folders(name)) > 1
        }
        self.commit(Changes(replace=fragmented_tables, next_ids=self._next_ids))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes. They are safe to delete once no job reads or writes them."""
        data_root = f"{self.location}/data"
        existing_folders = {
            f"{data_root}/{name}/{folder}"
            for name in Folder(self.spark, data_root).names()
            for folder in Folder(self.spark, f"{data_root}/{name}").names()
        }
        return sorted(existing_folders.difference(*map(self.folders, self.tables)))

    def size(self, *folders: str) -> int:
        """Return the total size of the given folders in bytes."""
        return sum(Folder(self.spark, folder).size() for folder in folders)

    def _write(self, name: str, rows: DataFrame) -> TableFiles:
        path = f"{self.location}/data/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return TableFiles(rows.schema, [path])

    def _write_all(self, tables: Tables) -> dict[str, TableFiles]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    *(partial(self._write, *table) for table in tables.items()),
                ),
            )
        )

    def _update(
        self, name: str, revision: Revision | None, new_rows: DataFrame | None
    ) -> TableFiles:
        if name not in self.tables:
            return self._write(name, new_rows)
        files = (
            self._revise(name, self.tables[name], revision)
            if revision
            else self.tables[name]
        )
        if new_rows is None:
            return files
        paths_to_compact = (
            sorted(files.paths, key=self.size)[: MAX_FOLDERS // 2]
            if len(files.paths) >= MAX_FOLDERS
            else []
        )
        if paths_to_compact:
            new_rows = new_rows.unionByName(
                replace(files, paths=paths_to_compact).read_unrevised(self.spark)
            )
        retained_paths = [path for path in files.paths if path not in paths_to_compact]
        return replace(
            files, paths=[*retained_paths, *self._write(name, new_rows).paths]
        )

    def _revise(self, name: str, files: TableFiles, revision: Revision) -> TableFiles:
        files = replace(files, key=revision.key)
        rows = revision.rows.withColumn("removed", lit(False))
        if revision.removed is not None:
            rows = rows.unionByName(
                revision.removed.withColumn("removed", lit(True)),
                allowMissingColumns=True,
            )
        if files.revisions:
            rows = rows.unionByName(
                files.read_revisions(self.spark).join(rows, revision.key, "anti")
            )
            revision_bytes = self.size(files.revisions)
            if (
                revision_bytes > _FEW_REVISED_BYTES
                and revision_bytes > _MAX_REVISED_FRACTION * self.size(*files.paths)
            ):
                return self._write(name, files.revised(self.spark, rows))
        return replace(files, revisions=self._write(name, rows).paths[0])

    def _publish(
        self,
        tables: Mapping[str, TableFiles],
        applied: Mapping[str, int],
        next_ids: Mapping[str, int],
    ) -> None:
        entries = {name: self._to_entry(files) for name, files in tables.items()}
        manifest = {"tables": entries, "applied": applied, "next_ids": next_ids}
        self._root.publish_text(
            _get_commit_path(self.version + 1), json.dumps(manifest)
        )
        self.version, self.tables = self.version + 1, dict(tables)
        self.applied, self._next_ids = dict(applied), dict(next_ids)

    def _to_entry(self, files: TableFiles) -> dict:
        """Serialize a table to a manifest entry. Paths inside the store are relative, so the store can be moved."""
        all_paths = (*files.paths, files.revisions)
        *paths, revisions = (
            path and path.removeprefix(f"{self.location}/") for path in all_paths
        )
        return {
            "schema": files.schema.jsonValue(),
            "paths": paths,
            "key": files.key,
            "revisions": revisions,
        }

    def _from_entry(self, entry: dict) -> TableFiles:
        if entry.get("retired"):
            raise ValueError(
                f"{self.location} lists retired files. Compact it with the release that merged into it."
            )
        all_paths = (*entry["paths"], entry.get("revisions"))
        *paths, revisions = (
            path if not path or ":/" in path else f"{self.location}/{path}"
            for path in all_paths
        )
        return TableFiles(
            StructType.fromJson(entry["schema"]), paths, entry.get("key"), revisions
        )
