"""ORC storage for token ids, sorted by ascending `doc_id`.

A store is a directory with two tables. `documents` is range-partitioned by id, with one file per
shard. Its integers are run-length encoded, and every stripe has a row index and Bloom filters on
`doc_id`, so a file can be read by one task per stripe and lookups skip most of it. `shards` holds
each shard's starting token offset; it is written last, so an incomplete store can't be read.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from purser.llm.arrays import lengths_to_offsets
from purser.llm.columns import sanitize_text
from purser.llm.sharing import broadcast, limit_text_batches
from purser.llm.tokenizing import TokenizerFile
from purser.sources.folders import join_path

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
)


def write_token_store(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    store_dir: str,
    *,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1_000,
) -> None:
    """Tokenize each text in full, append `end_id` and write a new store, failing if one exists.

    Null or empty text is stored as just `end_id`. Null ids sort first, and rows with duplicate ids
    are all kept, ordered by a hash of their text. Other columns are ignored, and empty input
    produces an empty store. Without `shards`, the session's shuffle settings determine file sizes.
    """
    spark = docs_df.sparkSession
    limit_text_batches(spark)
    broadcast_tokenizer = broadcast(spark, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_tokenizer.value.encoder()
        token_offset = 0
        for batch in batches:
            for rows, ids, lengths in encoder.encode_slices(batch["text"], end_id):
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "start_in_shard": token_offset + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    }
                )
                token_offset += len(ids)

    # The last two sort keys let a heavily skewed id span several shards.
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"),
        xxhash64(sanitize_text()).alias("digest"),
        spark_partition_id().alias("origin"),
        sanitize_text().alias("text"),
    )
    sort_keys = ["doc_id", "digest", "origin"]
    partitioned_df = texts_df.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    encoded_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, _ENCODED_SCHEMA
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    documents_path = join_path(store_dir, "documents")
    encoded_df.withColumn("shard", spark_partition_id()).write.options(
        **orc_options
    ).orc(documents_path)

    # The unpartitioned window is safe because there is only one row per shard.
    shard_sizes_df = (
        spark.read.orc(documents_path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes_df.withColumn("shard_start", shard_start).write.orc(
        join_path(store_dir, "shards")
    )


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `doc_ids`, like any filter on that column, is pushed down to the ORC indexes. No shuffle is
    needed: the shard table has one row per file and is broadcast.
    """
    docs_df = spark.read.orc(join_path(store_dir, "documents"))
    if doc_ids is not None:
        docs_df = docs_df.filter(col("doc_id").isin(list(doc_ids)))
    shard_starts_df = spark.read.orc(join_path(store_dir, "shards")).select(
        "shard", "shard_start"
    )
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    return docs_df.join(F.broadcast(shard_starts_df), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )
