"""Helpers for building small test datasets and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cytotally.schema import SCHEMAS


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session that mimics large-data plans by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return session


def run_selected_cases(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run ``check(job, session, folder)`` for a module's selected cases and yield futures keyed by ``(job, dataset)``.

    Intended for module-scoped fixtures. Cases run concurrently because planning a single job uses only one core.
    """
    spark = request.getfixturevalue("spark")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in cases:
        job, dataset = case["job"], case["dataset"]
        session = (
            create_cluster_like_session(spark)
            if dataset == "awkward"
            else spark.newSession()
        )
        futures[job, dataset] = pool.submit(
            check, job, session, request.getfixturevalue(dataset)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema registered for ``table_name``."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence]], skip: Sequence[str] = ()
) -> str:
    """Write every table not in ``skip`` as Parquet and return the directory. Tables not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - skip:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_report_parts(path: str) -> list[str]:
    """Return the contents of a report's part files, sorted by file name."""
    return [
        part.read_bytes().decode()
        for part in sorted(Path(path.removeprefix("file:")).glob("part-*"))
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def query_arrow(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def query_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of :func:`query_arrow` as a pandas DataFrame."""
    return query_arrow(data_dir, query).to_pandas()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: Sequence) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return [
        [value is None for value in row],
        non_floats,
        [round(value, 6) for value in floats],
        floats,
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order, counting duplicates. Floats use a relative or absolute ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            a == b
            or both_floats
            and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        )

    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = query_arrow(data_dir, query)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
