"""Test encoding, the token count cache and the token store against the tokenizer libraries."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, sha1, spark_partition_id

from purser.llm import tokenizing
from purser.llm.token_counts import count_tokens
from purser.llm.token_store import read_token_store, write_token_store
from purser.llm.tokenizing import TokenizerFile
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"   \n\t,.'!1aZéß漢😀  \x85\x1c\x7f",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("remembered_bytes", [0, 2_000, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, library_ids, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    encoder = tokenizer.encoder()
    for _ in range(60):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(50)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_other_tokenizers_encode_full_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    sp_file, hf_file = map(
        TokenizerFile.read, ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    sp_ids = sentencepiece.SentencePieceProcessor(model_proto=sp_file.content).encode(
        texts
    )
    hf_encodings = tokenizers.Tokenizer.from_buffer(hf_file.content).encode_batch(
        texts, add_special_tokens=False
    )
    assert sp_file.encoder().encode(pa.array(texts)).to_pylist() == sp_ids
    assert hf_file.encoder().encode(pa.array(texts)).to_pylist() == [
        e.ids for e in hf_encodings
    ]
    assert sp_file.version != hf_file.version


def test_token_counts_match_tokenizer_library(
    documents, tokenizer, library_ids, tmp_path, either_size
):
    rows = make_edge_case_rows()
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert_same_rows(count_tokens(documents(rows), tokenizer, str(tmp_path)), expected)
    assert pq.read_table(tmp_path).num_rows == len({text or "" for _, text in rows})


def test_encodes_only_cache_misses_and_caches_per_tokenizer(
    documents, tokenizer, tmp_path
):
    def get_token_counts(rows, tokenizer_file=tokenizer):
        return sorted(
            row.n_tokens
            for row in count_tokens(
                documents(rows), tokenizer_file, cache_dir
            ).collect()
        )

    cache_dir = str(tmp_path)
    assert get_token_counts([(1, "one two"), (2, "one two")]) == [2, 2]
    # Seed a cache with a sentinel count to verify that the cached value is used.
    [path] = [
        path for path in tmp_path.glob("*/*.parquet") if pq.read_metadata(path).num_rows
    ]
    sentinel_table = (
        pq.ParquetFile(path).read().set_column(1, "n_tokens", pa.array([77]))
    )
    seeded_dir = tmp_path / "planted" / path.parent.name
    seeded_dir.mkdir(parents=True)
    for name in ("first.parquet", "again.parquet"):
        pq.write_table(sentinel_table, seeded_dir / name)

    cache_dir = str(seeded_dir.parent)
    assert get_token_counts([(1, "one two"), (3, "three")]) == [1, 77]
    assert pq.read_table(seeded_dir).num_rows == 3
    assert get_token_counts(
        [(1, "one two")], TokenizerFile.read("piece_bpe_32k.model")
    ) == [2]


def test_count_tokens_handles_empty_input(documents, tokenizer, tmp_path):
    assert count_tokens(documents([]), tokenizer, str(tmp_path)).collect() == []


def test_token_store_round_trip_preserves_ids_and_order(
    spark, documents, tokenizer, library_ids, tmp_path
):
    rows = make_edge_case_rows()
    write_token_store(documents(rows), tokenizer, str(tmp_path), end_id=2, shards=5)
    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.n_tokens for row in stored] == [len(row.ids) for row in stored]
    assert [row.start for row in stored[1:]] == list(
        accumulate(r.n_tokens for r in stored[:-1])
    )
    doc_ids = [row.doc_id for row in stored]
    assert stored[0].start == 0 and doc_ids == [None, None, *sorted(doc_ids[2:])]

    files = sorted((tmp_path / "documents").glob("*.orc"))
    assert len(files) == 5
    assert [
        i for file in files for i in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_token_store_supports_predicate_pushdown_and_parallel_stripe_reads(
    spark, tokenizer, tmp_path
):
    docs = spark.range(20_000).select(
        (2 * col("id")).alias("doc_id"), sha1(col("id").cast("string")).alias("text")
    )
    write_token_store(
        docs, tokenizer, str(tmp_path), end_id=2, shards=1, stripe_bytes=1 << 16
    )
    [path] = (tmp_path / "documents").glob("*.orc")
    assert (
        orc.ORCFile(path).nstripes > 2 and orc.ORCFile(path).row_index_stride == 1_000
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(path)).filter(col("doc_id") == doc_id)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(30_500) <= 1_000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(30_501) == 0
    lookup_df = read_token_store(spark, str(tmp_path), [30_500, 7])
    assert "In(doc_id" in get_executed_plan(lookup_df) and lookup_df.count() == 1

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    partition_ids_df = (
        read_token_store(session, str(tmp_path)).select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > 2


def test_token_store_handles_empty_input_and_rejects_overwrite(
    spark, documents, tokenizer, tmp_path
):
    write_token_store(documents([]), tokenizer, str(tmp_path), end_id=2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents([]), tokenizer, str(tmp_path), end_id=2)
