"""Count tokens using a cache keyed by text digest, so the same tokenizer never encodes a text twice.

The cache is a Parquet table of (``digest``, ``n_tokens``) partitioned by tokenizer version. Lookups join on the
SHA-256 digest alone, and only one text per missing digest is re-read and encoded.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, unhex, xxhash64

from cytotally.llm.arrays import batch_slices
from cytotally.llm.frames import repartition_if_small
from cytotally.llm.tokenizer import Tokenizer
from cytotally.operators.joins import join_lookups
from cytotally.sources.files import Folder, literal_path
from cytotally.workspace import stage

_CACHE_SCHEMA = "digest binary, n_tokens long"


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"]):
                counts = [
                    len(tokenizer.encode(text))
                    for text in batch["text"][row_slice].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "digest": batch["digest"][row_slice],
                        "n_tokens": pa.array(counts, pa.int64()),
                    }
                )

    return texts.select("digest", "text").mapInArrow(
        count_partition_tokens, _CACHE_SCHEMA
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full normalised ``text`` of each document.

    Null text is replaced with the empty string, which has no tokens, and ``normalise`` is then applied if given. No
    other normalisation is done, since it could change the counts. Counts missing from ``cache_path`` are appended to
    it. Each cache entry is valid on its own, so interrupted runs and duplicate entries are harmless.

    Duplicate rows and rows with a null id are preserved. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    text = coalesce("text", lit(""))
    texts = (
        repartition_if_small(documents)
        .select("doc_id", (normalise(text) if normalise else text).alias("text"))
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    digests = stage(
        texts.selectExpr("doc_id", "digest", "BIGINT(octet_length(text)) AS n_bytes"),
        "text-digests",
    ).rows

    cache_dir = Folder(spark, f"{cache_path.rstrip('/')}/tokenizer={tokenizer.version}")
    cache_dir.create()

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(literal_path(cache_dir.uri))

    # Include doc_id in the join key so duplicate texts create no hot key and only one document per digest is fetched.
    join_key = xxhash64("doc_id", "digest")
    cache_misses = (
        digests.groupBy("digest")
        .agg(F.min(join_key).alias("holder"))
        .join(read_cache(), "digest", "anti")
    )
    uncached_keys = stage(cache_misses.select("holder"), "cache-misses")
    if uncached_keys.row_count:
        uncached_texts = join_lookups(
            texts.withColumn("holder", join_key), uncached_keys, on="holder", how="semi"
        )
        _encode(uncached_texts, tokenizer).distinct().write.mode("append").parquet(
            cache_dir.uri
        )
    return join_lookups(digests, read_cache().distinct(), on="digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )
