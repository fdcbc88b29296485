"""Pre-filter a large table with a Bloom filter so that only rows that may match a join are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit

from cytotally.operators.joins import unique_column_name

# Maximum number of 64-bit words to broadcast (8 MB including their indices).
_BITMAP_WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely do not.

    ``keys_df`` has a subset of the columns of ``df``, with the same types. Keys are hashed into a fixed-size bitmap.
    False positives go to the first DataFrame, at a rate of 3% for one million keys and 50% for 23 million.
    """
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_marks", df)
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, INT({key_hash} & 63))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined = df.withColumn(word_col, word_index).join(
        broadcast(bitmap), word_col, "left"
    )
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
