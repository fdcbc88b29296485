"""Checkpointing and staging of intermediate results so that they survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StructType,
)

from cytotally.functions.sql import NamedExpressions, to_aliased_columns
from cytotally.session import is_local_mode
from cytotally.sources.files import literal_path

_WORD_BYTES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="cytotally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/cytotally/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and, in the same pass, evaluate SQL ``aggregates`` over all its rows."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *to_aliased_columns(**aggregates))
    )
    return checkpointed_df, observation.get


@dataclass(frozen=True)
class Measured:
    """A materialised table with its measured size, which Spark can only estimate after a join or aggregation."""

    rows: DataFrame
    row_count: int
    size_in_bytes: int
    figures: Mapping[str, Any]

    def select(self, *columns: Column | str) -> "Measured":
        """Select columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def filter(self, condition: Column | str) -> "Measured":
        """Filter rows, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.filter(condition))

    def rename(self, column_mapping: Mapping[str, str]) -> "Measured":
        """Rename columns, keeping the measured size."""
        return replace(self, rows=self.rows.withColumnsRenamed(dict(column_mapping)))


def _value_size_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression for a value's size in bytes within a row."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return str(_WORD_BYTES)
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_WORD_BYTES}L * (2 + coalesce(array_size({column}), 0))"
    value = column if isinstance(data_type, BinaryType) else f"CAST({column} AS STRING)"
    return f"{_WORD_BYTES}L + coalesce(octet_length({value}), 0)"


def _build_size_aggregates(df: DataFrame) -> NamedExpressions:
    row_size = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return {"row_count": "count(*)", "size_in_bytes": f"coalesce(sum({row_size}), 0)"}


def checkpoint_and_measure(df: DataFrame, **aggregates: str) -> Measured:
    """Checkpoint ``df`` and measure its size in one pass. Results of extra SQL ``aggregates`` go in ``figures``."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, **_build_size_aggregates(df), **aggregates
    )
    return Measured(
        checkpointed_df, metrics.pop("row_count"), metrics.pop("size_in_bytes"), metrics
    )


def stage(df: DataFrame, prefix: str, **aggregates: str) -> Measured:
    """Like :func:`checkpoint_and_measure`, but write Parquet, which suits large tables read repeatedly or in part."""
    spark = df.sparkSession
    observation = Observation()
    folder = make_scratch_path(spark, prefix)
    df.observe(
        observation, *to_aliased_columns(**_build_size_aggregates(df), **aggregates)
    ).write.parquet(folder)
    metrics = dict(observation.get)
    staged_df = spark.read.schema(df.schema).parquet(literal_path(folder))
    return Measured(
        staged_df, metrics.pop("row_count"), metrics.pop("size_in_bytes"), metrics
    )


def measure_stored_table(df: DataFrame) -> Measured:
    """Measure the size of a table that is already in storage and so needs no checkpoint."""
    return Measured(
        df,
        *df.agg(*to_aliased_columns(**_build_size_aggregates(df))).first(),
        figures={},
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
