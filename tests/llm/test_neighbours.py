from math import inf, nan

import numpy as np
import pytest

from purser.llm import neighbours
from purser.llm.graph import beam_search, build_graph, scale_by_max_abs
from purser.llm.neighbours import build_graph_index, find_nearest_neighbours
from tests.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors(distribution, count=3_000):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 64))
    unit_vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
    return {
        "sphere": unit_vectors,
        "normal": noise,
        "mixed lengths": unit_vectors * rng.uniform(0.5, 2, (count, 1)),
        "tight clusters": unit_vectors[rng.integers(15, size=count)]
        + 0.1 * unit_vectors,
    }[distribution]


@pytest.mark.parametrize(
    "shape", ["sphere", "normal", "mixed lengths", "tight clusters"]
)
def test_recall_against_brute_force(frame, tmp_path, shape):
    vectors = generate_vectors(shape)
    vectors_df = frame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_graph_index(vectors_df, str(tmp_path / "index"))
    results = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 20
    ).collect()

    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(150), np.arange(150) * 20] = -inf
    ground_truth = {
        (20 * q, v)
        for q, top_k in enumerate(np.argsort(-dot_products)[:, :20])
        for v in top_k
    }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(ground_truth)
    exact_scores = [dot_products[row.query_id // 20, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, rel=1e-12)


def test_graph_degree_is_bounded_and_all_nodes_are_reachable():
    points = scale_by_max_abs(generate_vectors("tight clusters", 500))
    graph = build_graph(points, degree=6, beam=16, relaxation=1.2)
    assert graph.shape[1] <= 8 and not (graph == np.arange(500)[:, None]).any()
    assert sorted(beam_search(points, graph, points[:1], beam=500)[0]) == list(
        range(500)
    )


@pytest.mark.parametrize("shard_rows", [2, 16])
def test_handles_ties_and_edge_case_rows_across_tasks(
    frame, with_clashes, tmp_path, monkeypatch, shard_rows
):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_TASK", 1_300)
    valid_rows = [(i, [1.0, 0.0]) for i in range(40)] + [
        (i, [i - 45.5, 1.0]) for i in range(40, 50)
    ]
    valid_rows += [
        (60, [1.0, 2.0, 3.0]),
        (61, [1e100, 0.0, 0.0]),
        (62, [1.0]),
        (49, [0.5, 9.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = (
        valid_rows
        + valid_rows[:3]
        + list(enumerate(invalid_vectors, start=70))
        + [(None, [5.0, 5.0])]
    )
    vectors_df = with_clashes(frame(rows, SCHEMA))
    index = build_graph_index(
        vectors_df, str(tmp_path / "index"), shard_rows=shard_rows
    )

    def brute_force_top_three(query_id):
        scores = {}
        for query in (vector for row_id, vector in valid_rows if row_id == query_id):
            for vec_id, vector in valid_rows:
                if vec_id != query_id and len(vector) == len(query):
                    scores[vec_id] = max(
                        scores.get(vec_id, -inf), float(np.dot(query, vector))
                    )
        ranked = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:3]
        return [(query_id, rank, *hit) for rank, hit in enumerate(ranked, start=1)]

    expected = [
        hit for query_id in dict(valid_rows) for hit in brute_force_top_three(query_id)
    ]
    assert_same_rows(find_nearest_neighbours(index, vectors_df, 3), expected)


def test_results_are_independent_of_shard_grouping(frame, tmp_path, monkeypatch):
    vectors_df = frame(
        list(enumerate(generate_vectors("mixed lengths").tolist())), SCHEMA
    )
    index = build_graph_index(vectors_df, str(tmp_path / "index"), shard_rows=150)

    def search(values_per_task):
        monkeypatch.setattr(neighbours, "_NUMBERS_PER_TASK", values_per_task)
        neighbours_df = find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 50 = 0"), 5, beam=10
        )
        return sorted(neighbours_df.collect())

    assert search(10_000) == search(10_000_000)


def test_handles_empty_and_single_row_tables(frame, tmp_path):
    empty_df = frame([], SCHEMA)
    single_row_df = frame([(1, [2.0])], SCHEMA)
    assert (
        find_nearest_neighbours(
            build_graph_index(empty_df, str(tmp_path / "a")), single_row_df, 3
        ).count()
        == 0
    )
    index = build_graph_index(single_row_df, str(tmp_path / "b"))
    assert find_nearest_neighbours(index, empty_df, 3).count() == 0
    assert_same_rows(
        find_nearest_neighbours(index, single_row_df, 3, skip_own=False),
        [(1, 1, 1, 4.0)],
    )
