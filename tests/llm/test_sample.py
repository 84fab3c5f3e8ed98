"""Test queries on the sample documents against reference SQL and all-pairs comparisons."""

import json

import duckdb
import numpy as np
import pyarrow.parquet as pq

from purser.llm import queries
from purser.llm.__main__ import main
from purser.statements import get_sql_statement
from tests.compare import assert_matches_statement, assert_same_rows


def test_word_count_baseline_matches_reference_sql(spark, sample_dir):
    scored = queries.lattice_scores(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        connection.register("folds", scored.select(["doc_id", "held_out"]))
        expected = connection.sql(get_sql_statement("word_count_baseline")).fetchall()
    assert_same_rows(
        map(dict.values, scored.drop_columns("score").to_pylist()), expected
    )


def test_exact_hits_match_reference_sql(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir).drop("n_near")
    assert_matches_statement(overlap_df, "exact_benchmark_hits", sample_dir)


def test_simhash_groups_match_all_pairs_comparison(spark, sample_dir):
    ids, fingerprints, component_ids = zip(
        *queries.simhash_groups(spark, sample_dir).collect()
    )
    bits = np.array([int(fingerprint, 16) for fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    labels = np.array(ids)
    while (
        (next_labels := np.where(adjacency, labels, max(ids)).min(axis=1)) < labels
    ).any():
        labels = next_labels
    assert list(component_ids) == labels.tolist()


def test_cli_writes_token_counts_to_configured_cache(
    spark, sample_dir, library_ids, tmp_path, capsys
):
    spark.conf.set(queries.TOKEN_CACHE_SETTING, str(tmp_path / "cache"))
    try:
        main(["token_counts", sample_dir, str(tmp_path / "counts.parquet")])
    finally:
        spark.conf.unset(queries.TOKEN_CACHE_SETTING)

    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    counts = (
        pq.read_table(tmp_path / "counts.parquet")
        .sort_by("doc_id")["n_tokens"]
        .to_pylist()
    )
    assert json.loads(capsys.readouterr().out)["rows"] == len(texts)
    assert counts == [len(library_ids(text)) for text in texts]
    assert pq.read_table(tmp_path / "cache").num_rows == len(set(texts))
