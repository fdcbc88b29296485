"""Split CSV files that are too large for one task into numbered records.

Spark reads a large file in blocks of lines, but a quoted field may contain line breaks: a line continues a record if an
odd number of quotes precedes it in the file. Each task keeps running quote and line counts for its own partition,
without knowing whether it started inside a quoted field. That is resolved afterwards from per-block totals, so only
headers and multiline records are shuffled. In a file with unbalanced quotes, every line is treated as a record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from cytotally.functions.sql import to_aliased_columns
from cytotally.operators.joins import join_lookups
from cytotally.operators.reshape import union_all
from cytotally.workspace import checkpoint, checkpoint_and_measure, stage

_RECORD_KEY = ("file", "record_no")


def _with_running_counts(text_df: DataFrame) -> DataFrame:
    """Return each line with running counts for its partition.

    ``quotes_before`` counts the quotes preceding the line. ``even_so_far`` and ``odd_so_far`` count the non-empty
    lines, up to and including this one, that follow an even or an odd number of quotes.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        quote_total = even_total = odd_total = 0
        for batch in batches:
            quotes = batch["quotes"].to_numpy()
            non_empty = batch["filled"].to_numpy(zero_copy_only=False)
            quotes_before = quote_total + np.cumsum(quotes) - quotes
            even_counts = even_total + np.cumsum(non_empty & (quotes_before % 2 == 0))
            odd_counts = odd_total + np.cumsum(non_empty & (quotes_before % 2 == 1))
            yield pa.record_batch(
                [*batch.columns, quotes_before, even_counts, odd_counts],
                [*batch.column_names, *count_cols],
            )
            quote_total = quotes_before[-1] + quotes[-1]
            even_total = even_counts[-1]
            odd_total = odd_counts[-1]

    count_cols = ("quotes_before", "even_so_far", "odd_so_far")
    lines = text_df.select(
        *to_aliased_columns(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            line="value",
            quotes="""octet_length(value) - octet_length(replace(value, '"'))""",
            filled=r"value NOT IN ('', '\r')",
        )
    )
    counted_lines = lines.mapInArrow(
        add_running_counts,
        ", ".join([lines.schema.toDDL(), *(f"{name} bigint" for name in count_cols)]),
    )
    # Materialize the lines: block size depends on the number of executors, so a rescan could split the file differently.
    return stage(
        counted_lines.withColumn("place", monotonically_increasing_id()), "csv-lines"
    ).rows


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the quote parity and record number offset of each block.

    ``outside`` is the parity of ``quotes_before`` for lines that start outside a quoted field, or null if the file has
    unbalanced quotes. ``shift`` is the offset that converts running line counts to record numbers.
    """
    block_stats = lines.groupBy("file", "block").agg(
        *to_aliased_columns(
            quotes="sum(quotes)",
            quotes_before="min(quotes_before)",
            filled="array(count_if(filled AND quotes_before % 2 = 0), count_if(filled AND quotes_before % 2 = 1))",
            so_far="array(max(even_so_far), max(odd_so_far))",
        )
    )
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    parity_expr = f"INT((quotes_before + sum(quotes) {file_window} - quotes) % 2)"
    with_parity = block_stats.selectExpr(
        "*",
        f"IF(sum(quotes) OVER (PARTITION BY file) % 2 = 0, {parity_expr}, NULL) AS outside",
    )
    offset_expr = f"sum({_records('filled[0]', 'filled[1]')}) {file_window} - {_records('so_far[0]', 'so_far[1]')} - 1"
    return with_parity.selectExpr("file", "block", "outside", f"{offset_expr} AS shift")


def _records(even_count: str, odd_count: str) -> str:
    """Build SQL that counts record starts, given the counts of lines after an even and an odd number of quotes."""
    return f"CASE outside WHEN 0 THEN {even_count} WHEN 1 THEN {odd_count} ELSE {even_count} + {odd_count} END"


def extract_numbered_records(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers and the data records, numbered from 1, of a text scan that uses LF as its line separator.

    Both have the columns ``file``, ``record_no`` and ``record``. Headers also flag files with ``unbalanced`` quotes.
    """
    counted_lines = _with_running_counts(text_df)
    lines = (
        join_lookups(
            counted_lines,
            checkpoint_and_measure(_compute_block_offsets(counted_lines)),
            on=["file", "block"],
        )
        .selectExpr(
            "*",
            "outside IS NULL AS unbalanced",
            "unbalanced OR quotes_before % 2 = outside AS opens",
        )
        .withColumn(
            "record_no", expr(f"shift + {_records('even_so_far', 'odd_so_far')}")
        )
        .filter("filled OR NOT opens")
    )
    is_single_line_data = expr(
        "(unbalanced OR opens AND quotes % 2 = 0) AND record_no > 0"
    )
    reassembled = checkpoint(
        lines.filter(~is_single_line_data)
        .groupBy(*_RECORD_KEY, "unbalanced")
        .agg(
            *to_aliased_columns(
                line=r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n')"
            )
        )
    )
    record_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    headers = reassembled.filter("record_no = 0").selectExpr(
        *_RECORD_KEY, record_expr, "unbalanced"
    )
    data_dfs = (lines.filter(is_single_line_data), reassembled.filter("record_no > 0"))
    return headers, union_all(
        df.selectExpr(*_RECORD_KEY, record_expr) for df in data_dfs
    )
