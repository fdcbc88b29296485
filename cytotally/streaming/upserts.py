"""A keyed merge-on-read table that applies batches of upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cytotally.operators.dedup import keep_last
from cytotally.sources.store import Changes, TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``precedence`` (nulls lowest) per ``key``, in any arrival order.

    Batches are appended to a change log and merged on read. After ``compact_after`` batches the log is compacted
    into one part, or merged into the base table once it has reached a quarter of that table's size.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str]
    compact_after: int = 32

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        return keep_last(
            df.select(*self.schema.names), self.key, self.precedence
        ).select(*self.schema.names)

    def read(self, store: TableStore) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._resolve(store, store.read(self._recent, self.schema))

    def upsert(self, df: DataFrame, store: TableStore) -> Changes:
        """Return the changes that upsert ``df`` into the table, compacting it when due."""
        if len(store.folders(self._recent)) < self.compact_after:
            return Changes(append={self._recent: self.winners(df)})
        updates = store.read(self._recent).unionByName(df.select(*self.schema.names))
        if 4 * store.size(*store.folders(self._recent)) < store.size(
            *store.folders(self.name)
        ):
            return Changes(replace={self._recent: self.winners(updates)})
        return Changes(
            replace={
                self.name: self._resolve(store, updates),
                self._recent: updates.filter("false"),
            }
        )

    def _resolve(self, store: TableStore, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` with the base table, deduplicating only updated keys and leaving other rows unchanged."""
        base_df = store.read(self.name, self.schema)
        join_keys = list(self.key)
        candidates = base_df.join(updates, join_keys, "semi").unionByName(updates)
        return self.winners(candidates).unionByName(
            base_df.join(updates, join_keys, "anti")
        )
