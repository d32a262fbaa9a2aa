import random

import numpy as np
from greensward.operators.components import connected_components
from tests.support.model import label_connected_components


def test_components_of_long_path_star_and_isolated_nodes(spark, many_partitions):
    nodes = [f"{i:04d}" for i in range(900)]
    random.Random(14).shuffle(nodes)
    edges = list(zip(nodes[:500], nodes[1:501])) + [
        (nodes[600], neighbour) for neighbour in nodes[600:880]
    ]
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "id string"),
        "id",
        spark.createDataFrame(
            edges + edges[:50], "one string, other string"
        ).repartition(8),
        "lowest",
    )
    assert dict(components_df.collect()) == label_connected_components(nodes, edges)


def test_component_containing_one_third_of_nodes(spark, either_strategy):
    nodes_df = spark.range(300)
    edges_df = spark.range(99, numPartitions=3).selectExpr("3 * id + 3", "3 * id")
    components_df = connected_components(nodes_df, "id", edges_df, "group")
    assert components_df.columns == ["id", "group"]
    assert sorted(components_df.collect()) == [
        (node, node if node % 3 else 0) for node in range(300)
    ]
