"""Checks that report integrity constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, xxhash64

from cytotally.operators.joins import join_lookups
from cytotally.workspace import checkpoint_and_measure


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return rows with a null in any column. Parquet statistics let the scan skip row groups without nulls."""
    return df.filter(" OR ".join(f"{column} IS NULL" for column in df.columns))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their number of ``occurrences``."""
    return (
        df.groupBy(key).agg(count("*").alias("occurrences")).filter("occurrences > 1")
    )


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus rare false positives from hash collisions.

    Most keys are unique, so counting their hashes first avoids shuffling whole rows.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = checkpoint_and_measure(
        find_duplicate_keys(hashed, "_hash").select("_hash")
    )
    return join_lookups(hashed, duplicate_hashes, on="_hash", how="semi").drop("_hash")


def find_orphan_keys(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null ``key`` values missing from ``parent``, with their ``orphan_rows`` count and ``extra_aggs``.

    The child is pre-aggregated to one row per key (and ``by`` group), so hot keys do not skew the join.
    """
    child_keys = (
        child.dropna(subset=key)
        .groupBy(*by, key)
        .agg(count("*").alias("orphan_rows"), *extra_aggs)
    )
    return child_keys.join(parent.select(key), key, "anti")
