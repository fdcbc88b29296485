"""DataFrame helpers shared by several operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytotally.sources.files import estimate_size_in_bytes

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to give every core an input split. Return larger ones unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_in_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key that identifies a source row, even if its id is null or shared by rows with other content."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite numbers."""
    return vector.isNotNull() & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
