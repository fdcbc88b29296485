"""Jobs that run the operators with production settings on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cytotally.llm.chat import ChatCodec, conversation_digests, format_conversations
from cytotally.llm.embedding_dedup import embedding_groups
from cytotally.llm.extraction import extract_main_text
from cytotally.llm.jaccard import jaccard_groups
from cytotally.llm.language import LanguageModel, fit_language_model, identify_languages
from cytotally.llm.mixing import plan_mixture
from cytotally.llm.packing import tokenize_and_split, pack
from cytotally.llm.token_counts import count_tokens
from cytotally.llm.tokenizer import DEFAULT_FILE, Tokenizer
from cytotally.llm.top_k import quantise_vector, top_k
from cytotally.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cytotally.sources.files import literal_path
from cytotally.workspace import make_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _in_fold(1, folds=3)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, folds=4)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model, holding out a third of the documents for evaluation."""
    return fit_language_model(documents.filter(~_is_language_holdout()))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a quarter of the labels for evaluation."""
    return fit_toxicity_model(documents, labels.filter(~_is_toxicity_holdout()))


def chat_round_trip(turns: DataFrame, vocab_file: str = DEFAULT_FILE) -> DataFrame:
    """Format conversations, then hash the turns and training target text recovered from token IDs and loss masks."""
    codec = ChatCodec(Tokenizer(turns.sparkSession, vocab_file))
    return conversation_digests(format_conversations(turns, codec), codec)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(documents, train_language_model(documents))
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents,
        train_toxicity_model(documents, read_table(spark, data_dir, "labels")),
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocab_file: str = DEFAULT_FILE,
    max_tokens: int = 1024,
    cache_path: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over ``max_tokens``. Runs may share a ``cache_path``."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer(spark, vocab_file)
    counts_df = count_tokens(
        documents, tokenizer, cache_path or make_scratch_path(spark, "token-counts")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches, scored in fixed point, for each embedding with an ID divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector(col("embedding")).alias("vector")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % query_every == 0), k)


def packing_manifest(documents: DataFrame, vocab_file: str = DEFAULT_FILE) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token IDs."""
    pieces = tokenize_and_split(
        documents, Tokenizer(documents.sparkSession, vocab_file)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and number of direct matches, using five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
