"""Size-balanced sharding using Karmarkar-Karp differencing, keeping each group of documents in one shard."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from portal_uptake.llm.documents import select_texts
from portal_uptake.operators.joins import join_lookup
from portal_uptake.operators.numbering import number_rows
from portal_uptake.session import store


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: str = "text",
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, co-locating rows with the same ``group_by`` value.

    Also returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus one separator) and ``text_crc32``. Null texts and
    group keys are treated as empty strings. Rows with null or duplicate ids are assigned slots as usual. Slots are
    ordered by id, and the result is independent of input order and partitioning. Size ties are broken by hash.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.

    Balancing uses only the total size of each group, so a group may have any number of rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    group_key = xxhash64(coalesce(col(group_by).cast("string"), lit("")))
    doc_sizes_df = store(
        select_texts(docs, group_key.alias("group")).select(
            "doc_id",
            (octet_length("text").cast("long") + 1).alias("size"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
            "group",
        )
    )
    groups_df = store(doc_sizes_df.groupBy("group").agg(F.sum("size").alias("size")))
    assignments_df = join_lookup(
        doc_sizes_df,
        _assign_groups(groups_df, n_shards, groups_per_task).drop("size"),
        ["group"],
    ).drop("group")
    numbered_df = number_rows(
        assignments_df, ["doc_id", "size", "text_crc32"], "slot", within=["shard"]
    )
    return numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", (col("slot") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, assignments_df: DataFrame, output_dir: str) -> None:
    """Write documents to ``output_dir/shard=N`` in slot order. Ids must be unique and ``output_dir`` must not exist."""
    sharded_df = select_texts(docs).join(
        assignments_df.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return the shard index of each item, given each shard's initial load in bytes.

    Each item starts as its own partial partition, and the initial loads form one more. The two with the largest spread
    are merged, pairing the largest subset of one with the smallest of the other, until one partition remains.
    """
    n_items, n_shards = len(sizes), len(initial_loads)
    # A subset is (total bytes, highest member index). Indices from ``n_items`` onwards represent the shards.
    empty_subsets = [(0, -1)] * (n_shards - 1)
    partitions = [[(size, item), *empty_subsets] for item, size in enumerate(sizes)]
    partitions.append(
        sorted(
            ((load, n_items + shard) for shard, load in enumerate(initial_loads)),
            reverse=True,
        )
    )
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapify(heap)

    parents = np.arange(n_items + n_shards)
    while len(heap) > 1:
        _, tiebreaker, max_spread_partition = heappop(heap)
        subsets = []
        for (load, root), (other_load, other_root) in zip(
            max_spread_partition, reversed(heap[0][2])
        ):
            lower, higher = sorted((root, other_root))
            if lower >= 0:
                parents[lower] = higher
            subsets.append((load + other_load, higher))
        subsets.sort(reverse=True)
        heapreplace(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))

    while (parents < n_items).any():
        parents = parents[parents]
    return parents[:n_items] - n_items


def _assign_groups(
    groups_df: DataFrame, n_shards: int, groups_per_task: int
) -> DataFrame:
    """Assign groups to shards by running Karmarkar-Karp on blocks of about ``groups_per_task`` groups.

    A block cannot balance a group larger than the rest of the block. Groups above 1/``groups_per_task`` of the total
    bytes, which always fit in one task, are therefore assigned first. Each block then starts with a proportional share
    of the resulting shard loads.
    """
    n_groups, total_bytes = groups_df.agg(count("*"), F.sum("size")).first()
    is_large = (
        col("size") > total_bytes / groups_per_task
        if n_groups > groups_per_task
        else lit(True)
    )
    large_groups_df = store(
        _assign_groups_by_block(groups_df.filter(is_large), 1, [0.0] * n_shards)
    )
    shard_loads = dict(large_groups_df.groupBy("shard").sum("size").collect())
    remaining_bytes = (total_bytes or 0) - sum(shard_loads.values())
    if not remaining_bytes:
        return large_groups_df
    load_per_byte = [
        shard_loads.get(shard, 0) / remaining_bytes for shard in range(n_shards)
    ]
    return large_groups_df.unionByName(
        _assign_groups_by_block(
            groups_df.filter(~is_large), -(-n_groups // groups_per_task), load_per_byte
        )
    )


def _assign_groups_by_block(
    groups_df: DataFrame, n_blocks: int, load_per_byte: list[float]
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        sizes = block["size"].to_pylist()
        # Rotate the shard indices per block so that residual imbalances do not accumulate in one shard.
        shard_offset = block["block"][0].as_py()
        rotated_ids = partition_by_differencing(
            sizes, (np.roll(load_per_byte, -shard_offset) * sum(sizes)).tolist()
        )
        shard_ids = pa.array(
            (rotated_ids + shard_offset) % len(load_per_byte), pa.int32()
        )
        return block.select(["group", "size"]).append_column("shard", shard_ids)

    blocks_df = groups_df.withColumn("block", pmod("group", lit(n_blocks)))
    return blocks_df.groupBy("block").applyInArrow(
        assign_block, "group long, size long, shard int"
    )
