"""Test the jobs and pipeline on realistic tables against SQL, reference libraries or held-out labels."""

import html
import re
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from cytotally.llm import queries, queries_sql
from cytotally.llm.packing import bin_count_lower_bound
from cytotally.workspace import stage
from tests.llm.test_mixing import assert_meets_targets
from tests.support import assert_same_rows, collect_rows


def table(folder, name):
    return pd.read_parquet(Path(folder, f"{name}.parquet"))


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_sql(statement, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, pa.table(df))
        return pa.table(connection.sql(statement))


def conversation_digests(spark, folder):
    return queries.chat_round_trip(queries.read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (conversation_digests, "conversations", queries_sql.CONVERSATION_DIGESTS),
        (queries.nearest_embeddings, "embeddings", queries_sql.HIGHEST_INNER_PRODUCTS),
        (queries.near_duplicate_documents, "documents", queries_sql.SHINGLE_GROUPS),
    ],
    ids=["chat", "top-k", "jaccard"],
)
def test_job_matches_sql(spark, medium, job, source, statement):
    result = job(spark, medium).toArrow()
    expected = run_sql(statement, **{source: table(medium, source)})
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_language_accuracy_on_held_out_documents(spark, medium):
    predictions = to_pandas(queries.document_languages(spark, medium)).merge(
        table(medium, "documents"), validate="1:1"
    )
    assert list(predictions.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98 and predictions.score.between(0, 1).all()


def test_toxicity_accuracy_on_held_out_documents_without_label_leakage(
    spark, medium, tmp_path
):
    labels = table(medium, "labels")
    held_out_mask = np.array(
        [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    )
    table(medium, "documents").to_parquet(tmp_path / "documents.parquet")
    labels.assign(
        toxic=np.where(held_out_mask, 1 - labels.toxic, labels.toxic)
    ).to_parquet(tmp_path / "labels.parquet")

    predictions = queries.document_toxicity(spark, medium).toArrow()
    assert_same_rows(
        queries.document_toxicity(spark, str(tmp_path)), collect_rows(predictions)
    )
    test_set = predictions.to_pandas().merge(labels[held_out_mask])
    assert (
        test_set.held_out.all()
        and (test_set.predicted == test_set.toxic).mean() >= 0.93
    )
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.85


def test_extracted_page_text_matches_article_content(spark, medium):
    def extract_article_text(page_html):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = table(medium, "pages")
    expected_texts = pages.html.map(extract_article_text)
    assert_same_rows(
        queries.page_texts(spark, medium),
        zip(pages.page_id, pages.url, expected_texts, expected_texts.map(len)),
    )


def test_token_counts_match_reference_tokenizer(spark, small, library):
    documents = table(small, "documents")
    token_counts = documents.text.map(lambda text: len(library.encode(text).ids))
    expected = zip(
        documents.doc_id,
        documents.text.str.encode("utf-8").map(len),
        token_counts,
        token_counts > 1024,
    )
    assert_same_rows(queries.document_token_counts(spark, small), expected)


def test_embedding_link_counts_match_brute_force(spark, small):
    embeddings = table(small, "embeddings")
    vectors = np.stack(embeddings.embedding).astype(float)
    labels = embeddings.label.to_numpy()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = (
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    actual_df = queries.embedding_duplicates(spark, small).select("vec_id", "n_links")
    assert_same_rows(actual_df, zip(embeddings.vec_id, expected_degrees))


def test_packing_is_within_one_percent_of_lower_bound(spark, medium, library):
    pieces = to_pandas(queries.packed_documents(spark, medium)).merge(
        table(medium, "documents")
    )
    for piece in pieces[pieces.doc_id < 50].itertuples():
        ids = np.array([*library.encode(piece.text).ids, 0], "<u4")
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert pieces.sequence_id.nunique() <= 1.01 * bin_count_lower_bound(
        pieces.length.to_numpy(), 2048
    )


def test_mixture_meets_targets(spark, medium):
    mixture_df = queries.source_mixture(spark, medium)
    assert_meets_targets(mixture_df)
    assert mixture_df.filter("taken != size * copies").isEmpty()


def test_each_pipeline_stage_processes_previous_stage_output(spark, medium, library):
    documents_df = queries.read_table(spark, medium, "documents")
    results = [to_pandas(documents_df)]
    for name, transform in corpus_pipeline.STAGES:
        documents_df = stage(transform(spark, documents_df, medium), name).rows
        results.append(to_pandas(documents_df))
    raw, language_filtered, toxicity_filtered, deduplicated, mixed, packed = results

    for stage_input, stage_output in zip(results, results[1:-1]):
        assert set(stage_output.itertuples(index=False)) <= set(
            stage_input.itertuples(index=False)
        )
    assert len(language_filtered) >= 0.99 * len(raw)
    labels = table(medium, "labels").merge(language_filtered)
    retention_by_label = (
        labels.doc_id.isin(toxicity_filtered.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] >= 0.97 and retention_by_label[1] <= 0.1
    groups = run_sql(queries_sql.SHINGLE_GROUPS, documents=toxicity_filtered)
    assert sorted(deduplicated.doc_id) == sorted(
        set(groups["component_id"].to_pylist())
    )
    word_counts = [
        sum(len(text.split()) for text in df.text) for df in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    assert packed.length.sum() == sum(
        len(encoding.ids) + 1 for encoding in library.encode_batch(list(mixed.text))
    )


def test_pipeline_handles_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, small, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
