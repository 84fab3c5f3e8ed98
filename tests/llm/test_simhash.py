import random
import re

import numpy as np
import pytest
import xxhash

from purser.llm import simhash
from purser.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from purser.operators.joins import lookup
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.texts import make_edge_case_rows, generate_text


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(bits)


def signed(bits):
    return int(np.uint64(bits).view(np.int64))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def join_keys(df, join_strategy):
    """Return the join key columns for joins in the executed plan that use the given strategy."""
    return set(
        re.findall(
            r"(\w+)#",
            ",".join(re.findall(rf"{join_strategy} \[(.*?)\]", get_executed_plan(df))),
        )
    )


def test_groups_match_brute_force(documents, either_size):
    base_words = generate_text(50, 400).split()
    edited_texts = [
        " ".join([*base_words[:pos], "edit", *base_words[pos:]])
        for pos in range(0, 400, 20)
    ]
    rows = make_edge_case_rows() + list(enumerate(edited_texts, start=1_000))
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = reference_components(fingerprints, brute_force_edges(set(fingerprints), 4))

    def min_doc_id_in_group(fp):
        ids = [
            i
            for (i, _), other_fp in zip(rows, fingerprints)
            if labels[other_fp] == labels[fp]
        ]
        return min((i for i in ids if i is not None), default=None)

    expected = [
        (doc_id, fp, min_doc_id_in_group(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert len(set(labels.values())) < len(labels)
    assert_same_rows(find_near_duplicate_groups(documents(rows)), expected)


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 7])
def test_spanning_edges_preserve_connectivity_in_chains_and_skewed_buckets(
    frame, monkeypatch, limit
):
    monkeypatch.setattr(simhash, "_BLOCK_SIZE", 6)
    rng, fingerprints = random.Random(limit), {0, 2**64 - 1, 2**63}

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    for _ in range(150):
        base = rng.getrandbits(64)
        neighbour = flip_bits(base, limit)
        fingerprints |= {
            base,
            neighbour,
            flip_bits(neighbour, limit),
            flip_bits(base, limit + 1),
        }
    fingerprints |= {flip_bits(0, rng.randint(1, 9), range(20, 64)) for _ in range(200)}
    fingerprints = set(map(signed, fingerprints))

    edges = find_spanning_edges(
        frame([(fp,) for fp in fingerprints], "fingerprint bigint"), limit
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, limit)
    )


def test_dense_group_yields_far_fewer_edges_than_brute_force(frame):
    fingerprints = [(1 << a) | (1 << b) for a in range(40) for b in range(a)]
    edges_df = find_spanning_edges(
        frame([(fp,) for fp in fingerprints], "fingerprint bigint"), 4
    )
    assert edges_df.count() < len(brute_force_edges(fingerprints, 4)) / 20


def test_deduplication_keeps_exactly_one_row_per_group(documents):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (3, text_b),
        (None, text_c),
        (9, text_c),
    ]
    docs = documents([*rows, (7, None), (8, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(3, text_a.upper()), (3, text_b), (None, text_c), (7, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_variants_are_not_broadcast_even_for_small_inputs(frame):
    edges_df = find_spanning_edges(
        frame([(fp,) for fp in range(50)], "fingerprint bigint"), 4
    )
    assert {"variant", "tile"} <= join_keys(edges_df, "SortMergeJoin")
    assert not {"variant", "tile"} & join_keys(edges_df, "BroadcastHashJoin")


def test_deduplication_does_not_broadcast_fingerprints_or_retained_ids(documents):
    deduplicated_df = drop_near_duplicates(
        documents([(seed, generate_text(seed, 20)) for seed in range(10)])
    )
    assert "key" in join_keys(deduplicated_df, "SortMergeJoin")
    assert not {"key", "fingerprint"} & join_keys(deduplicated_df, "BroadcastHashJoin")


def test_lookup_table_contains_only_duplicate_groups(documents, monkeypatch):
    lookup_dfs = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        lookup_dfs.append(lookup_df)
        return lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(simhash, "lookup", lookup_spy)
    unique_rows = [(seed, generate_text(seed, 50)) for seed in range(30)]
    groups_df = find_near_duplicate_groups(
        documents(
            [*unique_rows, (40, generate_text(7, 50)), (None, generate_text(41, 50))]
        )
    )
    expected = [(doc_id, doc_id) for doc_id, _ in unique_rows] + [(40, 7), (None, None)]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
    assert [row.component_id for row in lookup_dfs[-1].collect()] == [7]


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
