"""Connected components by iterative graph contraction.

In each iteration, every task contracts its partition of the graph: each local component is reduced to a
representative node, the ``hub``. If a node has different hubs in different tasks, those hubs are connected by an
edge in the next, smaller graph. Hubs are reselected pseudorandomly each iteration, so even a long chain shrinks
geometrically. No task needs to hold an entire component or all the edges of one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.operators.keyed import join_aggregates
from barrelbook.shipping import register_module_by_value
from barrelbook.sources.filesystem import Folder
from barrelbook.sources.workspace import materialize, scratch_space

register_module_by_value(__name__)

# Arrow batches hold 10,000 rows by default, so a task contracts up to a million edges at a time.
BATCHES_AT_ONCE, _BATCH_ROWS = 100, 10_000


def connected_components(
    edges_df: DataFrame,
    output_dir: Folder | None = None,
    batches_at_once: int = BATCHES_AT_ONCE,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    The result is written to ``output_dir`` via ``materialize``, and intermediate results are deleted.
    """
    with scratch_space(edges_df.sparkSession) as scratch_dir:
        *mapping_dfs, components_df = _contract_graph(
            edges_df, scratch_dir, batches_at_once
        )
        for mapping_df in reversed(mapping_dfs):
            resolved_df = materialize(components_df, scratch_dir).toDF(
                "component", "merged_into"
            )
            joined_df = mapping_df.join(resolved_df, "component", "left")
            components_df = joined_df.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        return materialize(components_df, output_dir)


def _contract_graph(
    edges_df: DataFrame, scratch_dir: Folder, batches_at_once: int
) -> Iterator[DataFrame]:
    """Yield one mapping per iteration from each remaining ``node`` to its representative, as ``component``."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, hub {node_type}"
    for iteration in count():
        contract = partial(
            _contract_partition, salt=iteration, batches_at_once=batches_at_once
        )
        with scratch_dir.temporary_folder() as iteration_dir:
            distinct_edges_df = materialize(
                edges_df.select("a", "b").distinct(), iteration_dir
            )
            # Larger partitions contain more adjacent edges, so coalescing greatly reduces the number of iterations.
            num_partitions = (
                distinct_edges_df.count() // (batches_at_once * _BATCH_ROWS) + 1
            )
            hubs_df = materialize(
                distinct_edges_df.coalesce(num_partitions).mapInPandas(
                    contract, schema
                ),
                scratch_dir,
            )
        mapping_df = hubs_df.groupBy("node").agg(
            F.min("hub").alias("component"), F.max("hub").alias("last_hub")
        )
        yield mapping_df.drop("last_hub")
        conflicts_df = mapping_df.where("component <> last_hub")
        if conflicts_df.isEmpty():
            return
        edges_df = (
            join_aggregates(hubs_df, conflicts_df, ["node"])
            .where("hub <> component")
            .selectExpr("hub AS a", "component AS b")
        )


def _contract_partition(
    batches: Iterator[pd.DataFrame], salt: int, batches_at_once: int
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, batches_at_once)):
        edges_pdf = pd.concat(chunk)
        codes, nodes = pd.factorize(np.concatenate([edges_pdf["a"], edges_pdf["b"]]))
        permutation = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(salt))
        )
        src, dst = np.split(np.argsort(permutation)[codes], 2)
        yield pd.DataFrame(
            {
                "node": nodes[permutation],
                "hub": nodes[permutation][min_reachable_nodes(src, dst, len(nodes))],
            }
        )


def min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the minimum node ID reachable from each node. Node IDs are zero-based."""
    labels = np.arange(node_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
