"""Approximate maximum inner product search over a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, with one graph per shard. Queries are
batched into blocks and shards into groups, both of bounded size. Each task searches one shard group
for one query block and emits only the top results per query, so queries and results are shuffled
once per group rather than once per shard. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from purser.llm.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    lengths_to_offsets,
    concat_ranges,
)
from purser.llm.graph import beam_search, build_graph, scale_by_max_abs
from purser.operators.ranking import top_n
from purser.sources.scratch import written

_NODE_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, edges array<int>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Approximate number of values a task holds for queries, and again for indexed vectors. A row's
# ids, edges and results are counted as a fixed overhead per vector.
_NUMBERS_PER_TASK = 8 << 20
_PER_VECTOR_OVERHEAD = 64

_QUERIES_PER_STEP = 256


class _Shard:
    """In-memory search graph for a single shard."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._vectors = lists_to_matrix(nodes["embedding"])
        self._graph = lists_to_matrix(nodes["edges"])
        self._points = scale_by_max_abs(self._vectors)
        id_lists = nodes["vec_ids"].combine_chunks()
        self._ids = id_lists.flatten().to_numpy()
        self._copies = id_lists.value_lengths().to_numpy()

    def search(
        self, queries: np.ndarray, beam: int, ids_per_node: int
    ) -> list[np.ndarray]:
        """Return the query row, vector id and exact score of each candidate in the final beams."""
        hits = beam_search(
            self._points, self._graph, scale_by_max_abs(queries, axis=1), beam
        )
        with np.errstate(over="ignore", invalid="ignore"):
            products = [
                (self._vectors.take(n, 0, mode="clip") * queries).sum(1) for n in hits.T
            ]
        rows, columns = np.nonzero(hits < len(self._vectors))
        nodes = hits[rows, columns]
        scores = np.array(products)[columns, rows]
        id_counts = np.minimum(self._copies[nodes], ids_per_node)
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._copies)[nodes], id_counts)
        ]
        return [rows.repeat(id_counts), ids, scores.repeat(id_counts)]


def build_graph_index(
    vectors: DataFrame,
    folder: str,
    *,
    shard_rows: int = 4_096,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.05,
) -> DataFrame:
    """Build a graph index over all valid vectors, write it to a new Parquet table and return it.

    Rows are dropped if `vec_id` is null or `embedding` is null, empty, all zero, or has a null or
    non-finite component. Rows are deduplicated, and identical vectors within a shard share a node.
    Vectors of different dimensions get separate graphs. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_shards = max(math.ceil(valid_df.count() / shard_rows), 1)

    def build_shard(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        matrix, node_ids = np.unique(
            lists_to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        # Nodes are sorted by value before permuting, so their order is independent of row order.
        order = np.random.default_rng(0).permutation(len(matrix))
        order = order[
            np.argsort(
                -np.linalg.norm(scale_by_max_abs(matrix[order]), axis=1), kind="stable"
            )
        ]
        matrix = matrix[order]
        node_ids = np.argsort(order)[node_ids]
        id_offsets = lengths_to_offsets(np.bincount(node_ids)).astype(np.int32)
        return pa.table(
            {
                "shard": table["shard"][: len(matrix)],
                "node": np.arange(len(matrix), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    id_offsets, ids[np.lexsort([ids, node_ids])]
                ),
                "embedding": matrix_to_lists(matrix),
                "edges": matrix_to_lists(
                    build_graph(scale_by_max_abs(matrix), degree, beam, relaxation)
                ),
            }
        )

    shard_id = pmod(xxhash64("vec_id", "embedding"), lit(n_shards)).cast("int")
    sharded = valid_df.withColumn("shard", shard_id).repartitionById(n_shards, "shard")
    sharded.groupBy("shard", "dimensions").applyInArrow(
        build_shard, _NODE_SCHEMA
    ).write.parquet(folder)
    return vectors.sparkSession.read.schema(_NODE_SCHEMA).parquet(folder)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 128,
    skip_own: bool = True,
) -> DataFrame:
    """Return the approximate k nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, with ties broken by smallest `vec_id`.
    A query is compared with vectors of the same dimension, excluding its own id if `skip_own` is
    set; if there are fewer than k, all are returned. Invalid queries produce no rows. An id with
    multiple vectors, on either side, is deduplicated to its highest score. Returns no rows if the
    queries or the index are empty.
    """
    valid_queries = _filter_valid_vectors(queries)
    n_splits = ceil(F.sum(size("embedding") + _PER_VECTOR_OVERHEAD) / _NUMBERS_PER_TASK)
    n_blocks = valid_queries.agg(n_splits).first()[0] or 1
    # Split a small index more finely than memory requires, so that every core gets a task.
    min_groups = lit(
        math.ceil(index.sparkSession.sparkContext.defaultParallelism / n_blocks)
    )
    n_groups = index.agg(
        least(F.max("shard") + 1, greatest(n_splits, min_groups))
    ).first()[0]

    def search(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        if not len(nodes) or not len(query_block):
            return schema.empty_table()
        results = _search_group(nodes, query_block, k, max(beam, 2 * k), skip_own)
        return pa.Table.from_batches(
            [pa.record_batch(columns, schema) for columns in results]
        )

    block_id = pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)).cast("int")
    group_id = col("shard") % n_groups
    shard_tasks = sequence(group_id * n_blocks, (group_id + 1) * n_blocks - 1)
    block_tasks = sequence(block_id, lit(n_groups * n_blocks - 1), lit(n_blocks))
    nodes = index.withColumn("dimensions", size("embedding"))
    grouped_inputs = [
        df.withColumn("task", explode(tasks))
        .repartitionById(n_groups * n_blocks, "task")
        .groupBy("task", "dimensions")
        for df, tasks in ((nodes, shard_tasks), (valid_queries, block_tasks))
    ]
    hits = (
        grouped_inputs[0].cogroup(grouped_inputs[1]).applyInArrow(search, _HIT_SCHEMA)
    )
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_n(deduplicated, [desc("score"), "vec_id"], k, ["query_id"])
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Materialise the distinct valid rows as `vec_id`, `embedding` and `dimensions`."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    valid_df = vectors.filter(is_valid).select(col("vec_id").cast("bigint"), embedding)
    return written(
        valid_df.distinct().withColumn("dimensions", size("embedding")), "vectors"
    )


def _search_group(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int, skip_own: bool
) -> Iterator[list[np.ndarray]]:
    """Yield the top k ids and exact scores in a shard group for each query in a block."""
    shard_ids = nodes["shard"].to_numpy()
    shards = [
        _Shard(nodes.filter(shard_ids == shard_id)) for shard_id in np.unique(shard_ids)
    ]
    for start in range(0, len(query_block), _QUERIES_PER_STEP):
        batch = query_block.slice(start, _QUERIES_PER_STEP)
        query_ids = batch["vec_id"].to_numpy()
        queries = lists_to_matrix(batch["embedding"])
        rows = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for shard in shards:
            # Ids that share a vector tie on score, so only the smallest ones can reach the top k.
            hits = shard.search(queries, beam, k + 1)
            rows, ids, scores = map(np.append, (rows, ids, scores), hits)
            order = np.lexsort([ids, -scores, rows])
            if skip_own:
                order = order[ids[order] != query_ids[rows[order]]]
            top_k = order[_first_k_distinct_indices(rows[order], ids[order], k)]
            rows = rows[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
        yield [query_ids[rows], ids, scores]


def _first_k_distinct_indices(rows: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first k distinct ids per row. `rows` must be sorted ascending."""
    distinct_ids, codes = np.unique(ids, return_inverse=True)
    indices = np.sort(np.unique(rows * len(distinct_ids) + codes, return_index=True)[1])
    return indices[
        np.arange(len(indices)) - np.searchsorted(rows[indices], rows[indices]) < k
    ]
