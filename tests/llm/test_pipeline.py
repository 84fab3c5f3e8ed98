"""Test the pipeline and queries on a synthetic dataset with known cases and on an empty dataset."""

import hashlib
import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from purser.llm import queries
from tests.llm.texts import SYLLABLES, make_edge_case_rows, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(900, 14)
CLEAN_DOCUMENTS = {
    i: (generate_text(i, 60 + 9 * i, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 30)
}

# The email address is synthetic test data.
DIRTY_DOCUMENTS = {
    100: CLEAN_DOCUMENTS[3],
    101: (CLEAN_DOCUMENTS[89][0] + " eau", "cc"),
    102: (f"{generate_text(901, 30)}. {BENCHMARK_ITEM.upper()}!", "aa"),
    103: (f"{generate_text(902, 30)} jo@example.org", None),
    104: ("12345 ???", "aa"),
    105: (None, None),
}


def write_input_tables(frame, data_dir, docs_by_id, benchmark_items, vectors):
    rows = [
        (i, text, lang, None, len(text or "")) for i, (text, lang) in docs_by_id.items()
    ]
    frame(rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    embeddings_df = frame(vectors, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(frame, tmp_path_factory):
    vectors = [(i, [1.0, i]) for i in range(30)]
    items = [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)]
    return write_input_tables(
        frame,
        tmp_path_factory.mktemp("planted"),
        CLEAN_DOCUMENTS | DIRTY_DOCUMENTS,
        items,
        vectors,
    )


@pytest.fixture(scope="module")
def bare_dir(frame, tmp_path_factory):
    return write_input_tables(frame, tmp_path_factory.mktemp("bare"), {}, [], [])


@pytest.fixture(scope="module")
def by_id(spark, planted_dir):
    return lambda query: {
        row.doc_id: row for row in query(spark, planted_dir).collect()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_pipeline_packs_exactly_the_cleaned_documents(spark, planted_dir, tokenizer):
    token_ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, planted_dir).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    decode = tokenizers.Tokenizer.from_buffer(tokenizer.content).decode
    expected = {i: text for i, (text, _) in CLEAN_DOCUMENTS.items()} | {
        103: f"{generate_text(902, 30)} [EMAIL]"
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_cli_reports_stage_row_counts_and_reuses_outputs(planted_dir, tmp_path, capsys):
    for reused in (False, True):
        corpus_pipeline.main([planted_dir, str(tmp_path)])
        *filters, packing = json.loads(capsys.readouterr().out).values()
        assert [stage["rows"] for stage in filters] == [94, 92, 91, 91]
        assert {stage["reused"] for stage in (*filters, packing)} == {reused}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(
    spark, frame, with_clashes, planted_dir, name, stage
):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_clashes(frame(rows, DOCUMENT_SCHEMA))
    result_df = stage(spark, docs, planted_dir)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert {doc_id for doc_id, *_ in rows[12:37]} <= {
        row.doc_id for row in result_df.collect()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.language_id,
        queries.lattice_scores,
        queries.token_counts,
        queries.stored_token_ids,
        queries.graph_neighbours,
        queries.benchmark_overlap,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, bare_dir, query):
    assert query(spark, bare_dir).collect() == []


def test_folds_are_assigned_by_crc32_of_doc_id(by_id):
    for query, num_folds, fold in (
        (queries.language_id, 4, 2),
        (queries.lattice_scores, 5, 1),
    ):
        held_out_ids = {doc_id for doc_id, row in by_id(query).items() if row.held_out}
        assert held_out_ids == {
            i
            for i in CLEAN_DOCUMENTS | DIRTY_DOCUMENTS
            if zlib.crc32(str(i).encode()) % num_folds == fold
        }


def test_token_counts_and_checksums(by_id, library_ids):
    ids = library_ids(CLEAN_DOCUMENTS[0][0])
    longest_doc_tokens = library_ids(CLEAN_DOCUMENTS[89][0])
    counts = by_id(queries.token_counts)
    assert counts[89][2:] == (len(longest_doc_tokens), True) and counts[105] == (
        105,
        0,
        0,
        False,
    )
    length = len(ids) + 1
    assert by_id(queries.stored_token_ids)[0] == (0, 0, length, crc32([*ids, 2]))
    assert by_id(queries.packed_pieces)[0][:5] == (
        0,
        0,
        length,
        crc32([*ids, 1]),
        length,
    )


def test_detection_queries_return_expected_findings_and_digests(by_id):
    start = len(generate_text(902, 30)) + 1
    span = f"email:{start}:{start + 14}"
    pii_results = by_id(queries.personal_data)
    assert pii_results[103] == (103, 1, 0, 0, 0, sha256(span), span)
    assert pii_results[105] == (105, 0, 0, 0, 0, sha256(""), "")
    assert by_id(queries.benchmark_overlap)[102] == (
        102,
        44,
        14,
        2,
        sha256("10,9"),
        True,
        14,
    )
    groups = by_id(queries.simhash_groups)
    assert groups[105] == (105, "0" * 16, 105) and groups[101].component_id == 89
    assert by_id(queries.license_scan)[105] == (105, None, "", 0, "[]")


def test_graph_neighbours_queries_every_twentieth_vector(spark, planted_dir):
    results = sorted(queries.graph_neighbours(spark, planted_dir).collect())
    assert (
        len(results) == 40
        and results[0] == (0, 1, 1, 1.0)
        and results[20] == (20, 1, 29, 581.0)
    )
