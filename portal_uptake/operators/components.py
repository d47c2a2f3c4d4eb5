"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from portal_uptake.operators.joins import Lookup
from portal_uptake.session import rows_per_task, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to a ``component``, identified by one of its nodes.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes
    a constant fraction of the nodes regardless of topology, so even a long chain takes a logarithmic number
    of iterations. Once the remaining edges fit in a single task, their components are computed there.
    """
    edges = store(edges.select("a", "b"))
    node_mappings: list[DataFrame] = []
    while edges.count() > rows_per_task(edges.sparkSession):
        node_mappings.append(store(_lowest_neighbour(edges, seed=len(node_mappings))))
        edges = store(_contract_edges(edges, node_mappings[-1]))

    components = _find_components_in_one_task(edges)
    for node_mapping in reversed(node_mappings):
        joined = Lookup.of(store(components.withColumnRenamed("node", "into"))).join_to(
            node_mapping, ["into"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "into").alias("component")
        )
    return components


def _lowest_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_endpoint = least(build_sort_key("a"), build_sort_key("b")).alias("lower_end")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("into"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    is_small = Lookup.of(node_mapping).is_small
    for end in ("a", "b"):
        edges = Lookup(node_mapping.toDF(end, f"{end}_into"), is_small).join_to(
            edges, [end]
        )
    return (
        edges.filter(col("a_into") != col("b_into"))
        .select(
            least("a_into", "b_into").alias("a"),
            greatest("a_into", "b_into").alias("b"),
        )
        .distinct()
    )


def _find_components_in_one_task(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        endpoints = pa.concat_arrays(
            [batch[end] for end in ("a", "b") for batch in edge_batches]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )
