"""Connected components by iterative graph contraction.

Each step maps every node to a representative (itself or a neighbour) and relabels the edges.
Choosing representatives by a fresh hash shrinks any graph geometrically, regardless of its diameter
(Bögeholz et al., "In-database connected component analysis", 2020). The choice is an aggregation,
so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from purser.operators.joins import lookup, with_group_aggregates
from purser.sources.scratch import (
    checkpoint,
    checkpoint_with_size,
    estimate_task_count,
    written,
    materialize_with_size,
)

_EDGE_COLUMNS = ("low", "high")


def group_linked_members(df: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that are transitively connected through shared links.

    Takes (member, link) rows, where a null link connects nothing, and returns one row per member
    with `group` (the smallest member of its group) and `group_size`. To avoid generating all pairs,
    each member is connected only to the smallest member that shares the link.
    """
    df = written(df.select(member, link), "holdings")
    linked_df = df.filter(col(link).isNotNull())
    shared_links = (
        linked_df.groupBy(link)
        .agg(F.min(member).alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(linked_df, shared_links, [link], "inner", rows_per_key="holders")
    labels = checkpoint(
        connected_components(edges.select(member, "anchor")).toDF(member, "label")
    )
    groups = with_group_aggregates(
        labels, ["label"], group=F.min(member), group_size=count("*")
    )
    singletons = df.select(
        member, col(member).alias("group"), lit(1).alias("group_size")
    )
    return (
        singletons.unionByName(groups.drop("label"))
        .groupBy(member)
        .agg(F.min("group").alias("group"), F.max("group_size").alias("group_size"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `label` of each non-isolated `node` in a two-column edge list.

    The label is one of the component's nodes.
    """
    steps = []
    edges, size = checkpoint_with_size(_normalize_edges(edges))
    while size.rows:
        # The graph shrinks quickly, so scale the task count down with it.
        num_tasks = estimate_task_count(edges.sparkSession, size)
        mapping, mapping_size = checkpoint_with_size(
            _contraction_targets(edges, len(steps)).coalesce(num_tasks)
        )
        for endpoint in _EDGE_COLUMNS:
            targets = mapping.withColumnRenamed("node", endpoint)
            joined = lookup(
                edges,
                targets,
                [endpoint],
                "inner",
                rows_per_key="degree",
                size=mapping_size,
            )
            edges = joined.withColumn(endpoint, col("target")).select(*_EDGE_COLUMNS)
        edges, size = materialize_with_size(
            _normalize_edges(edges).coalesce(num_tasks), "edges"
        )
        steps.append((mapping, mapping_size))

    # Each step's labels have one row per mapping row, so the mapping's size can be reused.
    labels = edges.toDF("node", "label")
    for mapping, mapping_size in reversed(steps):
        labelled = lookup(
            mapping, labels.withColumnRenamed("node", "target"), ["target"], size=size
        )
        labels = labelled.select("node", coalesce("label", "target").alias("label"))
        size = mapping_size
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as (low, high), drop self-loops and deduplicate."""
    ordered = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        *_EDGE_COLUMNS
    )
    return ordered.filter(col("low") < col("high")).distinct()


def _contraction_targets(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's `degree` and `target`, the lowest-ranked of itself and its neighbours.

    Odd steps rank by hash and even steps by node ID. A high-degree node tends to have the smallest
    ID of many nodes, so ranking by ID contracts all its neighbours into it in one step.
    """
    ranks = [
        xxhash64(name, lit(step)) if step % 2 else col(name) for name in _EDGE_COLUMNS
    ]
    candidate = when(ranks[0] < ranks[1], col("low")).otherwise(col("high"))
    return (
        edges.withColumn("node", explode(array(*_EDGE_COLUMNS)))
        .groupBy("node")
        .agg(
            min_by(candidate, least(*ranks)).alias("target"), count("*").alias("degree")
        )
    )
