"""Synthetic test data and pure-Python reference implementations shared by the operator tests."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cytotally.workspace import create_local_table

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key node digest copies size score count document origin rank shard block piece length offset item row section "
    "chunk host path holder verdict n_bytes n_tokens fingerprint weight target predicted lang_pred _salt _range"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 %%% 5678",
    "naïve café ß 𝔱ext 日本語    it's <|endoftext|> \x00 \\",
    "word " * 30_000,
    "a" * 40_000 + " " * 20_000 + "b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder string column for each conflicting name that is not already in the DataFrame."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and the conflicting columns."""
    return with_conflicting_columns(
        create_local_table(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
        )
    )


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts with unique IDs, followed by a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "another text"),
        (None, "no id here"),
    ]


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs of row indices and return each row's degree and the minimum ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{i} for i in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(degrees, component_ids))
