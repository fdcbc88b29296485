"""Main text extraction for web pages, by diffing each page against same-host pages with the closest URLs.

Pages adjacent in URL order are assumed to share a template, so lines in their longest common subsequence are removed
as boilerplate. Diffing alone has two failure modes, which markup corrects where available: it misses boilerplate whose
text varies between pages, and it would remove a paragraph that two articles happen to share.

Duplicate pages take a single position in the sort order, that of their first URL, and have the same lines removed.
A page with no lines in common is never used as a reference page, and the search skips any number of such pages.

Only line hashes are sorted and compared, in blocks of bounded size, so no host has to fit in a single task.
"""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    collect_set,
    explode,
    expr,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from cytotally.llm.alignment import longest_common_subsequence
from cytotally.llm.arrays import to_list_array, from_list_array, batch_slices
from cytotally.llm.frames import row_key, repartition_if_small
from cytotally.llm.page_lines import CHROME, PROSE, UNDECIDED, extract_text_blocks
from cytotally.operators.joins import join_lookups
from cytotally.operators.ordering import number_rows
from cytotally.workspace import Measured, checkpoint_and_measure, stage

# Number of pages each page is diffed against. Common prefixes only shrink with distance in sort order, so the closest
# pages lie within this many positions.
_NUM_REFERENCE_PAGES = 2
# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:[^:/?#]*:)?(?://)?(?:[^/?#@]*@)?([^:/?#]*)(?::\d*)?([^?#]*)"


def _fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``host`` and ``path``, the hashes of its ``lines``, and the indices of its ``content`` lines.

    Content is every line not classified as ``CHROME``. ``body`` is the content hash, which duplicate pages share, and
    ``is_undecided`` is true if the markup leaves any content to be classified by diffing.
    """

    def fingerprint_page(html: str | None) -> tuple[np.ndarray, np.ndarray, int, bool]:
        lines = extract_text_blocks(html)
        line_hashes = np.array(
            [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines],
            np.int64,
        )
        labels = np.array([label for _, label in lines], np.int8)
        body_hash = xxhash.xxh3_64_intdigest(line_hashes[labels != CHROME]) >> 1
        return (
            line_hashes,
            np.flatnonzero(labels != CHROME),
            body_hash,
            UNDECIDED in labels,
        )

    @arrow_udf("lines array<long>, content array<int>, body long, is_undecided boolean")
    def fingerprint_udf(pages: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint_page(html)
            for rows in batch_slices(pages)
            for html in pages[rows].to_pylist()
        )
        line_hashes, content_indices, body_hashes, is_undecided = zip(*fingerprints)
        list_columns = [
            to_list_array(line_hashes, np.int64),
            to_list_array(content_indices, np.int32),
        ]
        columns = [
            *list_columns,
            pa.array(body_hashes, pa.int64()),
            pa.array(is_undecided, pa.bool_()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lines", "content", "body", "is_undecided"]
        )

    host = lower(regexp_extract("url", _URL_PATTERN, 1))
    path = regexp_extract("url", _URL_PATTERN, 2)
    valid_pages = pages.select(
        "key", host.alias("host"), path.alias("path"), "html"
    ).filter("host != '' AND html != ''")
    return valid_pages.withColumn("outline", fingerprint_udf("html")).select(
        "key", "host", "path", "outline.*"
    )


def _nearest_pages(
    page: int, hosts: Sequence[str], paths: Sequence[str], positions: Sequence[int]
) -> list[int]:
    """Rank a page's same-host neighbours by longest common path prefix, then by distance in URL order."""

    def distance_key(other: int) -> tuple[int, int]:
        return -len(commonprefix([paths[page], paths[other]])), abs(
            positions[other] - positions[page]
        )

    window = range(
        max(page - _NUM_REFERENCE_PAGES, 0),
        min(page + _NUM_REFERENCE_PAGES + 1, len(hosts)),
    )
    return sorted(
        (other for other in window if other != page and hosts[other] == hosts[page]),
        key=distance_key,
    )


def _diff_block(block: pa.Table) -> pa.Table:
    """For each page the block owns, return the content indices ``shared`` with all its reference pages, if any.

    A page is flagged ``is_stranded`` instead if a reference page, such as an error page, shares no lines with it.
    """
    block = block.sort_by("place")
    hosts, paths, positions = (
        block[name].to_pylist() for name in ("host", "path", "place")
    )
    line_hashes = from_list_array(block["lines"])
    content_indices = from_list_array(block["content"])
    pages, deletions, needs_fallback = [], [], []
    for page in np.flatnonzero(block["is_own"].to_numpy()).tolist():
        reference_pages = _nearest_pages(page, hosts, paths, positions)[
            :_NUM_REFERENCE_PAGES
        ]
        alignments = [
            longest_common_subsequence(line_hashes[page], line_hashes[other])
            for other in reference_pages
        ]
        shared = set(content_indices[page].tolist()).intersection(*alignments)
        if alignments and (shared or not all(alignments)):
            pages.append(page)
            deletions.append(content_indices[page].searchsorted(sorted(shared)))
            needs_fallback.append(not all(alignments))
    result = block.select(["host", "body", "place"]).take(np.array(pages, np.int64))
    result = result.append_column("shared", to_list_array(deletions, np.int32))
    return result.append_column("is_stranded", pa.array(needs_fallback, pa.bool_()))


def _diff_blocks(blocks: DataFrame) -> DataFrame:
    schema = (
        "host string, body long, place long, shared array<int>, is_stranded boolean"
    )
    return blocks.groupBy("block").applyInArrow(_diff_block, schema)


def _build_fallback_blocks(
    ranked_pages: DataFrame, unmatched_pages: Measured
) -> DataFrame:
    """Build a block for each unmatched page from the nearest pages on either side that share a line with it.

    However far away they are in URL order, they become adjacent once the host's lines are sorted by hash and position.
    """
    occurrences = ranked_pages.select(
        "host", "place", explode(array_distinct("lines")).alias("line")
    )
    line_keys = checkpoint_and_measure(
        join_lookups(occurrences, unmatched_pages, on="place", how="semi")
        .select("host", "line")
        .distinct()
    )
    ranked_lines = number_rows(
        join_lookups(occurrences, line_keys, on=["host", "line"], how="semi"),
        ["host", "line", "place"],
        "turn",
    )
    nearest_expr = (
        f"filter(places, (place, at) -> abs(at + 1 - own) <= {_NUM_REFERENCE_PAGES})"
    )
    return (
        join_lookups(ranked_lines, unmatched_pages, on="place", how="semi")
        .selectExpr(
            "host",
            "line",
            "place AS block",
            f"explode(sequence(turn - {_NUM_REFERENCE_PAGES}, turn + {_NUM_REFERENCE_PAGES})) turn",
        )
        .join(ranked_lines, ["host", "line", "turn"])
        .groupBy("block")
        .agg(sort_array(collect_set("place")).alias("places"))
        .filter("size(places) > 1")
        .withColumn("own", expr("array_position(places, block)"))
        .selectExpr("block", f"explode({nearest_expr}) AS place")
        .join(ranked_pages, "place")
        .withColumn("is_own", expr("block = place"))
    )


def _find_shared_lines(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate pages, diff them in overlapping URL-ordered blocks, and join ``shared`` back to every page key."""
    first = F.min(struct("path", "key", "lines", "content"))
    deduplicated = fingerprints.groupBy("host", "body").agg(
        first.alias("first"), F.max("is_undecided").alias("is_undecided")
    )
    distinct = deduplicated.select("host", "body", "is_undecided", "first.*")
    ranked_pages = number_rows(
        distinct, ["host", "path", "key"], "place", start=_NUM_REFERENCE_PAGES
    ).drop("key")
    block_ids_expr = f"sequence((place - {_NUM_REFERENCE_PAGES}) DIV {block_size:d}, (place + {_NUM_REFERENCE_PAGES}) DIV {block_size:d})"
    is_own = expr(f"is_undecided AND block = place DIV {block_size:d}")
    blocks = ranked_pages.selectExpr(
        "*", f"explode({block_ids_expr}) AS block"
    ).withColumn("is_own", is_own)
    diffs = stage(
        _diff_blocks(blocks), "differenced-pages", stranded="count_if(is_stranded)"
    )
    shared = diffs.rows.filter("NOT is_stranded")
    if diffs.figures["stranded"]:
        fallback_blocks = _build_fallback_blocks(
            ranked_pages, diffs.filter("is_stranded").select("place")
        )
        shared = shared.unionByName(_diff_blocks(fallback_blocks))
    deletions = checkpoint_and_measure(shared.select("host", "body", "shared"))
    page_deletions = join_lookups(
        fingerprints.filter("is_undecided").select("key", "host", "body"),
        deletions,
        on=["host", "body"],
    )
    return page_deletions.groupBy("key").agg(F.max("shared").alias("shared"))


def extract_main_text(pages: DataFrame, block_size: int = 512) -> DataFrame:
    """Return the id, URL and main ``text`` of the whole page for each (``page_id``, ``url``, ``html``) row.

    Character references are decoded, whitespace within a text block is collapsed, and blocks are joined with newlines
    in page order. Null or empty HTML gives an empty string. A page that has no host, or shares no lines with any
    non-duplicate page on its host, is classified by markup alone. Pages with equal paths are ordered by id, and
    identical HTML on the same host gives the same text. Other columns are ignored, and empty input gives empty output.
    """

    def remove_boilerplate(html: str | None, shared: list[int] | None) -> str:
        shared_indices = set(shared or ())
        content = enumerate(
            (text, label)
            for text, label in extract_text_blocks(html)
            if label != CHROME
        )
        return "\n".join(
            text
            for index, (text, label) in content
            if label == PROSE or index not in shared_indices
        )

    @arrow_udf("string")
    def remove_boilerplate_udf(pages: pa.Array, shared: pa.Array) -> pa.Array:
        batches = (
            zip(pages[rows].to_pylist(), shared[rows].to_pylist())
            for rows in batch_slices(pages)
        )
        return pa.concat_arrays(
            [
                pa.array([remove_boilerplate(*page) for page in batch], pa.string())
                for batch in batches
            ]
        )

    keyed = repartition_if_small(pages).select(
        "page_id", "url", "html", row_key("page_id", "url", "html").alias("key")
    )
    shared = stage(
        _find_shared_lines(
            stage(_fingerprint_pages(keyed), "page-outlines").rows, block_size
        ),
        "shared-lines",
    )
    joined = join_lookups(keyed, shared, on="key", how="left")
    return joined.select(
        "page_id", "url", remove_boilerplate_udf("html", "shared").alias("text")
    )
