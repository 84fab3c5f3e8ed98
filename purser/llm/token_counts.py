"""Token counts computed once per text and tokenizer, and cached across runs.

The cache is an append-only Parquet table of `digest` and `n_tokens`, partitioned by the tokenizer's
version digest. Concurrent runs may append duplicate entries, which is harmless.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, octet_length, sha2, unhex

from purser.llm.columns import sanitize_text
from purser.llm.sharing import broadcast, limit_text_batches
from purser.llm.tokenizing import TokenizerFile
from purser.operators.joins import lookup
from purser.session import broadcast_threshold_bytes
from purser.sources import folders
from purser.sources.scratch import checkpoint_with_size, written

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, adding any cache misses to the cache.

    Text is normalised only in ways that can't change a count: null becomes the empty string, which
    has no tokens, and invalid UTF-8 bytes become U+FFFD. Long texts are not truncated. Each input
    row produces one output row, even with a null or duplicate id, and identical texts are encoded
    once. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs_df.sparkSession
    partition_dir = folders.join_path(cache_dir, f"tokenizer={tokenizer.version}")
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests_df = written(texts_df.select("doc_id", n_bytes, "digest"), "digests")
    cache_keys_df = digests_df.groupBy("digest").agg(count("*").alias("copies"))

    missing_keys_df = cache_keys_df.join(
        _read_cache_entries(spark, partition_dir), "digest", "left_anti"
    ).select("digest")
    missing_keys_df, size = checkpoint_with_size(missing_keys_df)
    if size.rows:
        uncached_df = texts_df.select("digest", "text")
        if size.bytes <= broadcast_threshold_bytes(spark):
            uncached_df = uncached_df.join(
                F.broadcast(missing_keys_df), "digest"
            ).dropDuplicates(["digest"])
        else:
            # Deduplicate first to reduce rows before the only shuffle, which the join then reuses.
            uncached_df = uncached_df.dropDuplicates(["digest"]).join(
                missing_keys_df.hint("shuffle_hash"), "digest"
            )
        new_entries_df = uncached_df.select(
            "digest", _token_count(spark, tokenizer).alias("n_tokens")
        )
        new_entries_df.write.mode("append").parquet(partition_dir)

    counts_df = cache_keys_df.join(
        _read_cache_entries(spark, partition_dir).dropDuplicates(["digest"]), "digest"
    )
    joined_df = lookup(digests_df, counts_df, ["digest"], rows_per_key="copies")
    return joined_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cache_entries(spark: SparkSession, partition_dir: str) -> DataFrame:
    paths = [partition_dir] if folders.exists(spark, partition_dir) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)


def _token_count(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    limit_text_batches(spark)
    broadcast_tokenizer = broadcast(spark, tokenizer)

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = broadcast_tokenizer.value.encoder()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [lengths for _, _, lengths in encoder.encode_slices(texts)]
                )
            )

    return token_count("text")
