"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
return unmodified rows of ``documents``; source mixing upsamples some of them under the same id.

Null or empty text is filtered out in the first stage. Later stages handle it safely: it never matches as a duplicate,
has no words, and is packed as just the end token id. Text is never truncated. Null ids, languages and sources are
passed through, and extra columns are preserved until packing. Duplicate rows are deduplicated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cytotally.llm.jaccard import drop_near_duplicates
from cytotally.llm.language import filter_by_language
from cytotally.llm.mixing import mix_documents
from cytotally.llm.queries import (
    train_language_model,
    packing_manifest,
    read_table,
    train_toxicity_model,
)
from cytotally.llm.toxicity import drop_toxic
from cytotally.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including upsampled copies, to a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name).rows
    return docs
