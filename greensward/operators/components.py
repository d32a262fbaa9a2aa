"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import summarize
from greensward.kernels.batches import coalesce_batches
from greensward.operators.keys import JoinSide
from greensward.runtime import materialize, save_and_reload

# Bytes of edge data that a task processes at a time.
_CHUNK_BYTES = 64 << 20


def connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` to ``nodes``, holding the lowest ``key`` in each node's component.

    ``edges`` has two columns of node keys. In each iteration, every task finds the components of
    its local edges, each node takes its lowest-ranked candidate leader, and edges between different
    leaders carry over to the next iteration. Ranks are rehashed every iteration, so the graph
    contracts by a constant factor even for long chains. Iteration stops when no edges remain.

    One component may hold most of the nodes, so every join on a leader is broadcast or salted.
    """
    edges = edges.toDF("a", "b").where("a != b")
    node_type = edges.schema["a"].dataType.simpleString()
    labels = nodes.selectExpr(key, f"{key} AS label")
    for iteration in count():
        ranks = (
            f"xxhash64({endpoint}, {iteration}) AS rank_{endpoint}" for endpoint in "ab"
        )
        star_edges = save_and_reload(
            edges.selectExpr("a", "b", *ranks).mapInArrow(
                _merge_linked, f"node {node_type}, leader {node_type}, rank long"
            )
        )
        min_rank_leaders = summarize(
            star_edges, ["node"], follows="min_by(leader, (rank, leader))"
        )
        leaders = JoinSide.counted(min_rank_leaders)
        labels = _remap_values(labels, "label", leaders)
        edges = materialize(
            _remap_values(_remap_values(star_edges, "node", leaders), "leader", leaders)
            .where("node != leader")
            .selectExpr("least(node, leader) AS a", "greatest(node, leader) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = materialize(labels)
    min_keys = summarize(labels, ["label"], lowest=f"min({key})").where(
        "lowest != label"
    )
    components = _remap_values(
        labels, "label", JoinSide.counted(min_keys)
    ).withColumnRenamed("label", output_column)
    return nodes.join(components, key)


def _remap_values(df: DataFrame, column: str, mapping: JoinSide) -> DataFrame:
    """Remap ``column`` using the (old, new) pairs in ``mapping``, keeping unmatched values."""
    lookup = mapping._replace(rows=mapping.rows.toDF(column, "_new"))
    joined = lookup.matched_with(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _merge_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, within each chunk of edges."""
    for edges in coalesce_batches(batches, _CHUNK_BYTES):
        endpoints = pa.chunked_array(
            edges["a"].chunks + edges["b"].chunks
        ).combine_chunks()
        endpoint_ranks = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(endpoint_ranks)
        encoded = pc.dictionary_encode(endpoints.take(rank_order))
        nodes = encoded.dictionary
        node_indices = np.empty(len(endpoints), int)
        node_indices[rank_order] = encoded.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        leader = np.arange(len(nodes))
        rank[node_indices] = endpoint_ranks
        a, b = node_indices.reshape(2, -1)
        while (leader[a] != leader[b]).any():
            edge_leaders = leader[a], leader[b]
            np.minimum.at(leader, np.maximum(*edge_leaders), np.minimum(*edge_leaders))
            while (leader[leader] != leader).any():
                leader = leader[leader]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(leader), "rank": rank[leader]}
        )
