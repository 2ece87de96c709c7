"""Connected components of an undirected graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import with_group_aggregates
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A single task can process this many edges in a few seconds, using about 100 MB of memory.
MAX_EDGES_PER_TASK = 500_000
MAX_EDGES_PER_TASK_SETTING = "spark.lodgelens.taskEdges"


def connected_components(
    edges: DataFrame, max_task_edges: int | None = None
) -> DataFrame:
    """Label each ``node`` linked by edges ``(a, b)`` with the smallest node in its ``component``.

    Nodes can be numbers, strings or flat structs of those. The graph is reduced by randomised
    contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash. Each iteration removes a roughly constant fraction of the nodes, so even a long
    chain needs only O(log n) iterations, and a high-degree node costs only a map-side minimum. Once
    at most ``max_task_edges`` edges remain, they are processed in a single task.
    """
    max_task_edges = max_task_edges or int(
        edges.sparkSession.conf.get(MAX_EDGES_PER_TASK_SETTING, str(MAX_EDGES_PER_TASK))
    )
    node_type = edges.schema["a"].dataType.simpleString()
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.write(_deduplicate_edges(edges))
        mappings = []
        while edges.count() > max_task_edges:
            mapping = scratch.write(_pick_representatives(edges, seed=len(mappings)))
            contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping)
            edges = scratch.write(_deduplicate_edges(contracted))
            mappings.append(mapping)

        labels = edges.coalesce(1).mapInArrow(
            _label_local_components, f"node {node_type}, component {node_type}"
        )
        for mapping in reversed(mappings):
            labels = scratch.write(_relabel(mapping, "component", labels))
        if mappings:
            labels = with_group_aggregates(
                labels, ["component"], F.min("node").alias("smallest")
            )
            labels = labels.selectExpr("node", "smallest AS component")
        return materialize_to_parquet(labels)


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_column``. An isolated node is its own component."""
    return _relabel(
        df.selectExpr("*", f"{node_column} AS component"), "component", components
    )


def union_find(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's component root, given edge endpoints as zero-based node indices.

    Runs a vectorised union-find in memory: attach each root to a smaller one, compress paths, and
    repeat until convergence.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS choice",
    )
    representative = F.expr(f"min(struct(xxhash64({seed}, choice), choice)).choice")
    return endpoints.groupBy("node").agg(representative.alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    relabelled = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    fields = pa.table({"node": endpoints}).flatten().to_pandas()
    ranks = fields.groupby(list(fields), sort=True).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(ranks, return_index=True)[1])
    root = union_find(*ranks.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
